"""DuckDB SQL equivalents of the `imputation` jobs."""

from yearbook.plans import shared_sql as sql

_FILLED = (sql.PANEL, sql.build_imputation_ctes("panel"))

MEDIAN_IMPUTATION = sql.build_statement(
    *_FILLED, f"SELECT {sql.CELL_KEYS}, value, origin FROM filled"
)

REGIONAL_MEDIAN_IMPUTATION = sql.build_statement(
    *_FILLED,
    f"""regions AS (
    SELECT indicator_code, year, region_name, 'year_median' AS origin, {sql.median("value")} AS regional
    FROM series_filled JOIN country_profiles USING (country_name) GROUP BY 1, 2, 3)""",
    f"""SELECT {sql.CELL_KEYS}, coalesce(regional, value) AS value,
        if(regional IS NULL, filled.origin, 'region_median') AS origin
    FROM filled LEFT JOIN country_profiles USING (country_name)
    LEFT JOIN regions USING (indicator_code, year, region_name, origin)
    WHERE filled.origin <> 'observed'""",
)

INTERPOLATED_PANEL = sql.build_statement(
    sql.OBSERVED,
    f"""calendar AS (SELECT *, unnest(range(1970, 2016)) AS year FROM (SELECT DISTINCT {sql.SERIES_KEYS} FROM observed)),
neighbours AS (
    SELECT {sql.SERIES_KEYS}, c.year,
        max(o.year) FILTER (o.year <= c.year) AS x0, arg_max(value, o.year) FILTER (o.year <= c.year) AS y0,
        min(o.year) FILTER (o.year > c.year) AS x1, arg_min(value, o.year) FILTER (o.year > c.year) AS y1
    FROM calendar c JOIN observed o USING ({sql.SERIES_KEYS}) GROUP BY 1, 2, 3)""",
    f"""SELECT {sql.CELL_KEYS}, y0 + coalesce((year - x0) / (x1 - x0) * (y1 - y0), 0) AS value,
        CASE WHEN year = x0 THEN 'observed' WHEN x1 IS NULL THEN 'carried' ELSE 'interpolated' END AS origin
    FROM neighbours WHERE x0 IS NOT NULL""",
)

IMPUTATION_BACKTEST = sql.build_statement(
    sql.OBSERVED,
    f"""by_series AS (
    SELECT {sql.SERIES_KEYS}, a.year, abs(a.value - {sql.median("b.value")}) AS series_miss
    FROM observed a JOIN observed b USING ({sql.SERIES_KEYS}) WHERE a.year <> b.year GROUP BY 1, 2, 3, a.value),
by_year AS (
    SELECT a.country_name, indicator_code, year, abs(a.value - median(b.value)) AS year_miss
    FROM observed a JOIN observed b USING (indicator_code, year)
    WHERE a.country_name <> b.country_name GROUP BY 1, 2, 3, a.value)""",
    f"""SELECT indicator_code, count(*) AS tested, avg(series_miss) AS series_error, avg(year_miss) AS year_error,
        max(series_miss) AS worst_series_error
    FROM by_series JOIN by_year USING ({sql.CELL_KEYS}) GROUP BY 1""",
)

IMPUTATION_RANK_SHIFT = sql.build_statement(
    *_FILLED,
    sql.STANDINGS,
    f"""after_fill AS (
    SELECT {sql.SERIES_KEYS}, {sql.endpoint_growth_percent("value")} AS filled_percent,
        arg_min(origin, year) <> 'observed' AS first_filled, arg_max(origin, year) <> 'observed' AS last_filled
    FROM filled WHERE value IS NOT NULL AND {sql.IN_CATALOG} GROUP BY 1, 2)""",
    f"""SELECT {sql.SERIES_KEYS}, filled_percent, growth AS observed_percent, {sql.rank("filled_percent")} AS filled_rank,
        place AS observed_rank, observed_rank - filled_rank AS places_gained, first_filled, last_filled
    FROM after_fill LEFT JOIN standings USING ({sql.SERIES_KEYS})""",
)
