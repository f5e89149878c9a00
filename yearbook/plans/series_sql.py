"""DuckDB reference queries for the `series` jobs."""

from yearbook.plans import shared_sql as sql

_STEPS = f"""{sql.OBSERVED},
steps AS (
    SELECT *, lag(year) OVER in_time AS previous_year, lag(value) OVER in_time AS previous_value
    FROM observed WINDOW in_time AS (PARTITION BY {sql.SERIES_KEYS} ORDER BY year))"""

SERIES_GAPS = sql.build_statement(
    _STEPS,
    f"""SELECT {sql.SERIES_KEYS}, previous_year + 1 AS gap_start, year - 1 AS gap_end,
        year - previous_year - 1 AS gap_years,
        count(*) FILTER (obs_year > previous_year AND obs_year < year) AS listed_years,
        previous_value AS value_before, value AS value_after
    FROM steps JOIN panel_values USING ({sql.SERIES_KEYS}) WHERE year - previous_year > 1 GROUP BY ALL""",
)

SERIES_OUTLIERS = sql.build_statement(
    sql.OBSERVED,
    f"""centres AS (
    SELECT {sql.SERIES_KEYS}, {sql.median("value")} AS series_median, min(year) AS first_year, max(year) AS last_year
    FROM observed GROUP BY 1, 2 HAVING count(*) >= 5),
spreads AS (
    SELECT {sql.SERIES_KEYS}, {sql.median("abs(value - series_median)")} AS spread
    FROM observed JOIN centres USING ({sql.SERIES_KEYS}) GROUP BY 1, 2)""",
    f"""SELECT observed.*, series_median, 0.6745::DOUBLE * (value - series_median) / nullif(spread, 0) AS score,
        year IN (first_year, last_year) AS is_endpoint
    FROM observed JOIN centres USING ({sql.SERIES_KEYS}) JOIN spreads USING ({sql.SERIES_KEYS}) WHERE abs(score) > 3.5""",
)

YEAR_OVER_YEAR_CHANGE = sql.build_statement(
    _STEPS,
    f"""SELECT {sql.CELL_KEYS}, value, previous_year, value - previous_value AS change,
        {sql.percent("previous_value", "value")} AS change_percent,
        avg(value) OVER (PARTITION BY {sql.SERIES_KEYS} ORDER BY year RANGE 4 PRECEDING) AS moving_mean
    FROM steps""",
)

GROWTH_SPELLS = sql.build_statement(
    _STEPS,
    f"""classed AS (
    SELECT *, if(year = previous_year + 1, {sql.percent("previous_value", "value")}, NULL) AS growth,
        {sql.growth_class("growth")} AS growth_class
    FROM steps),
turns AS (
    SELECT *, growth_class IS DISTINCT FROM lag(growth_class) OVER (PARTITION BY {sql.SERIES_KEYS} ORDER BY year) AS turn
    FROM classed),
spells AS (SELECT *, sum(turn::INT) OVER (PARTITION BY {sql.SERIES_KEYS} ORDER BY year) AS spell FROM turns)""",
    f"""SELECT {sql.SERIES_KEYS}, min(previous_year) AS start_year, max(year) AS end_year, growth_class,
        arg_min(previous_value, year) AS start_value, arg_max(value, year) AS end_value
    FROM spells WHERE growth_class <> 'undefined'
    GROUP BY {sql.SERIES_KEYS}, spell, growth_class HAVING count(*) >= 3""",
)
