"""DuckDB reference queries for the `repairs` jobs."""

from yearbook.plans import shared_sql as sql
from yearbook.plans.extracts_sql import ranking_from
from yearbook.plans.quality_sql import COUNTRY_IDENTITY_GROUPS

SPLICED_GROWTH_RANKING = ranking_from(
    sql.build_typed_ctes("indicator_long", "unspliced"),
    f"""names AS ({COUNTRY_IDENTITY_GROUPS}),
typed AS (
    SELECT u.* REPLACE (coalesce(main_name, u.country_name) AS country_name)
    FROM unspliced u LEFT JOIN names USING (country_name))""",
)

UNIT_SLIP_REPAIRS = sql.build_statement(
    sql.TYPED_LONG,
    f"""firsts AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY {sql.CELL_KEYS} ORDER BY row_id) = 1),
neighboured AS (
    SELECT {sql.CELL_KEYS}, value, lag(value) OVER in_time AS value_before, lead(value) OVER in_time AS value_after,
        (value_before + value_after) / 2 AS expected, nullif(expected / nullif(value, 0), 0) AS ratio,
        sign(ratio) * pow(10, round(log10(abs(ratio)))) AS factor, value * factor AS repaired
    FROM firsts WHERE isfinite(value) WINDOW in_time AS (PARTITION BY {sql.SERIES_KEYS} ORDER BY year))""",
    """SELECT * EXCLUDE (expected, ratio) FROM neighboured
    WHERE factor <> 1 AND greatest(abs(value_before - expected), abs(repaired - expected)) < 0.25 * abs(expected)""",
)
