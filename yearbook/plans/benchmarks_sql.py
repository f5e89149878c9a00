"""DuckDB SQL equivalents of the `benchmarks` jobs."""

from yearbook.plans import shared_sql as sql

INDICATOR_YEAR_COVERAGE = sql.build_statement(
    sql.PANEL,
    sql.build_imputation_ctes("panel"),
    """SELECT indicator_code, year, count(*) AS listed, count(*) FILTER (origin = 'observed') AS reported,
        count(*) FILTER (origin = 'series_median') AS series_fillable,
        count(*) FILTER (origin = 'year_median') AS year_fillable,
        count(*) FILTER (origin = 'unfilled') AS unfillable,
        reported / (SELECT count(DISTINCT country_name) FROM panel) AS reported_share
    FROM filled GROUP BY 1, 2""",
)

INDICATOR_YEAR_DISTRIBUTION = sql.build_statement(
    sql.OBSERVED,
    """SELECT indicator_code, year, count(*) AS countries, min(value) AS min_value,
        quantile_cont(value, 0.25) AS lower_quartile, quantile_cont(value, 0.5) AS median_value,
        quantile_cont(value, 0.75) AS upper_quartile, max(value) AS max_value
    FROM observed GROUP BY 1, 2""",
)

REGION_INCOME_ROLLUP = sql.build_statement(
    sql.OBSERVED,
    """placed AS (
    SELECT observed.*, coalesce(region_name, 'unknown') AS region_name,
        coalesce(income_group, 'unknown') AS income_group, if(population > 0, population, NULL) AS weight
    FROM observed LEFT JOIN country_profiles USING (country_name))""",
    """SELECT indicator_code, year,
        ['region_income', 'region', 'income', 'world'][grouping(region_name, income_group) + 1] AS level,
        region_name, income_group, count(*) AS countries, avg(value) AS mean_value,
        sum(value * weight) / sum(weight) AS weighted_mean
    FROM placed GROUP BY indicator_code, year, CUBE (region_name, income_group)""",
)

INDICATOR_INEQUALITY = sql.build_statement(
    sql.OBSERVED,
    """weighted AS (
    SELECT *, population / sum(population) OVER peers AS w FROM observed JOIN country_profiles USING (country_name)
    WHERE population > 0 WINDOW peers AS (PARTITION BY indicator_code, year)
    QUALIFY min(value) OVER peers >= 0 AND max(value) OVER peers > 0)""",
    "ratios AS (SELECT *, value / sum(w * value) OVER (PARTITION BY indicator_code, year) AS r FROM weighted)",
    """regions AS (
    SELECT indicator_code, year, sum(w) AS share, sum(w * r) / sum(w) AS mean, count(*) AS members,
        sum(if(r > 0, w * r * ln(r), 0)) AS terms
    FROM ratios GROUP BY indicator_code, year, region_name)""",
    """pairs AS (
    SELECT indicator_code, year, sum(a.w * b.w * abs(a.r - b.r)) / 2 AS gini
    FROM ratios a JOIN ratios b USING (indicator_code, year) GROUP BY ALL)""",
    """SELECT indicator_code, year, sum(members)::BIGINT AS countries, gini, sum(terms) AS theil,
        sum(if(mean > 0, share * mean * ln(mean), 0)) AS theil_between, theil - theil_between AS theil_within
    FROM regions JOIN pairs USING (indicator_code, year) GROUP BY indicator_code, year, gini""",
)
