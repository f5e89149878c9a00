"""DuckDB SQL equivalents of the jobs in `rankings`."""

from yearbook.plans import shared_sql as sql

GROWTH_RANKING = sql.build_statement(
    sql.RANKING,
    "SELECT * FROM ranking ORDER BY indicator_code, ranking_crescimento NULLS LAST, country_name",
)

CLASSIFY_GROWTH = sql.build_statement(
    sql.STANDINGS,
    f"SELECT {sql.SERIES_KEYS}, growth AS growth_percent, {sql.growth_class('growth')} AS growth_class FROM standings",
)

WINDOW_GROWTH_RANKING = sql.build_statement(
    sql.PANEL,
    sql.build_imputation_ctes("panel"),
    f"""SELECT {sql.SERIES_KEYS}, a.value AS start_value, b.value AS end_value,
        {sql.percent("a.value", "b.value")} AS growth_percent, {sql.rank("growth_percent")} AS growth_rank,
        (a.origin <> 'observed')::BIGINT + (b.origin <> 'observed')::BIGINT AS filled_endpoints
    FROM filled a JOIN filled b USING ({sql.SERIES_KEYS})
    WHERE a.year = 2010 AND b.year = 2015 AND a.value IS NOT NULL AND b.value IS NOT NULL AND {sql.IN_CATALOG}""",
)

ANNUALISED_GROWTH_RANKING = sql.build_statement(
    sql.STANDINGS,
    f"""SELECT {sql.SERIES_KEYS}, last_year - first_year AS span_years,
        CASE WHEN span_years > 0 AND earliest > 0 AND latest > 0
            THEN (pow(latest / earliest, 1 / span_years) - 1) * 100 END AS annual_percent,
        {sql.rank("round(annual_percent, 6)")} AS annual_rank
    FROM standings""",
)

ROLLING_GROWTH_RANKING = sql.build_statement(
    sql.OBSERVED,
    f"""periods AS (
    SELECT {sql.SERIES_KEYS}, b.year AS end_year, {sql.percent("a.value", "b.value")} AS growth_percent
    FROM observed a JOIN observed b USING ({sql.SERIES_KEYS}) WHERE b.year = a.year + 5)""",
    f"""SELECT *, {sql.rank("growth_percent", "indicator_code, end_year")} AS growth_rank,
        count(growth_percent) OVER (PARTITION BY indicator_code, end_year) AS ranked_countries
    FROM periods""",
)

REGIONAL_GROWTH_RANKING = sql.build_statement(
    sql.STANDINGS,
    f"""placed AS (SELECT standings.*, region_name FROM standings LEFT JOIN country_profiles USING (country_name)),
regions AS (SELECT indicator_code, region_name, {sql.median("growth")} AS region_median FROM placed GROUP BY 1, 2)""",
    f"""SELECT {sql.SERIES_KEYS}, region_name, growth AS growth_percent, place AS global_rank,
        if(region_name IS NULL, NULL, {sql.rank("growth", "indicator_code, region_name")}) AS region_rank,
        region_median
    FROM placed LEFT JOIN regions USING (indicator_code, region_name)""",
)

YEARLY_LEVEL_RANKS = sql.build_statement(
    sql.OBSERVED,
    f"""levels AS (
    SELECT observed.*,
        {sql.rank("if(higher_is_better IS FALSE, -value, value)", "indicator_code, year")} AS level_rank,
        count(*) OVER (PARTITION BY indicator_code, year) AS countries
    FROM observed LEFT JOIN indicator_specs USING (indicator_code))""",
    f"""SELECT levels.*, rank_before - level_rank AS places_gained
    FROM levels LEFT JOIN (SELECT {sql.SERIES_KEYS}, year + 1 AS year, level_rank AS rank_before FROM levels)
        USING ({sql.CELL_KEYS})""",
)

LEAGUE_MOBILITY = sql.build_statement(
    f"tiers AS (SELECT *, (level_rank - 1) * 5 // countries + 1 AS tier FROM ({YEARLY_LEVEL_RANKS}))",
    """SELECT a.indicator_code, a.tier AS from_tier, b.tier AS to_tier, count(*) AS moves,
        count(*) / sum(count(*)) OVER (PARTITION BY a.indicator_code, a.tier) AS share
    FROM tiers a JOIN tiers b
        ON a.country_name = b.country_name AND a.indicator_code = b.indicator_code AND a.year + 10 = b.year
    GROUP BY 1, 2, 3""",
)

COUNTRY_SCORECARD = sql.build_statement(
    sql.STANDINGS,
    """scores AS (
    SELECT country_name, if(higher_is_better, 1, -1) AS direction,
        cume_dist() OVER (PARTITION BY indicator_code ORDER BY direction * latest) AS on_level,
        cume_dist() OVER (PARTITION BY indicator_code ORDER BY direction * (latest - earliest)) AS on_progress
    FROM chosen JOIN indicator_specs USING (indicator_code) WHERE higher_is_better IS NOT NULL)""",
    """SELECT country_name, count(*) AS indicators, avg(on_level) AS level_score,
        avg(on_progress) AS progress_score, rank() OVER (ORDER BY round(level_score, 9) DESC) AS overall_rank
    FROM scores GROUP BY 1""",
)
