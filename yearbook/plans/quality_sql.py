"""DuckDB SQL equivalents of the jobs in `quality`."""

from yearbook.plans import shared_sql as sql
from yearbook.schema import ID_COLUMNS

_MASKED_FIELDS = ", ".join(
    map(sql.present, [*ID_COLUMNS, "year_text", "value_text", "footnote"])
)

_ROW_OUTCOMES = f"""{sql.TYPED_LONG},
{sql.CLEAN},
fates AS (
    SELECT t.row_id, t.indicator_code, clean.row_id AS kept_row_id,
        CASE WHEN raw.any_field IS NULL THEN 'empty_row' WHEN t.country_name IS NULL THEN 'no_country'
            WHEN t.indicator_code IS NULL THEN 'no_indicator' WHEN t.year IS NULL THEN 'bad_year'
            WHEN filled.value IS NOT NULL AND t.row_id <> clean.row_id THEN 'duplicate' ELSE filled.origin
        END AS fate
    FROM all_typed t
    LEFT JOIN clean USING ({sql.CELL_KEYS})
    JOIN (SELECT row_id, coalesce({_MASKED_FIELDS}) AS any_field FROM indicator_long) raw ON raw.row_id = t.row_id
    LEFT JOIN filled ON filled.row_id = t.row_id)"""

REJECTED_ROWS = sql.build_statement(
    _ROW_OUTCOMES,
    """SELECT row_id, fate AS reason, if(fate = 'duplicate', kept_row_id, NULL) AS kept_row_id
    FROM fates WHERE fate NOT IN ('observed', 'series_median', 'year_median')""",
)

CLEANING_RECONCILIATION = sql.build_statement(
    _ROW_OUTCOMES,
    """SELECT indicator_code, count(*) AS rows_in,
        count(*) FILTER (fate IN ('empty_row', 'no_country', 'no_indicator', 'bad_year')) AS bad_key_rows,
        count(*) FILTER (fate = 'unfilled') AS unfilled_rows,
        count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
        count(*) FILTER (fate = 'observed') AS kept_observed,
        count(*) FILTER (fate = 'series_median') AS kept_series_median,
        count(*) FILTER (fate = 'year_median') AS kept_year_median
    FROM fates GROUP BY 1""",
)

DUPLICATE_CONFLICTS = sql.build_statement(
    sql.TYPED_LONG,
    f"""SELECT {sql.CELL_KEYS}, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
        min(value) AS min_value, max(value) AS max_value, min(row_id) AS kept_row_id,
        first(value ORDER BY row_id) AS kept_value, kept_value IS NULL AND count(value) > 0 AS hides_observed
    FROM typed GROUP BY {sql.CELL_KEYS} HAVING count(*) > 1""",
)

PANEL_VALIDATION = sql.build_statement(
    """checks AS (
    SELECT v.country_name, v.indicator_code, obs_year, unnest([
        if(p.country_name IS NULL, 'unknown_country', NULL),
        if(v.country_code <> p.country_code, 'code_mismatch', NULL),
        if(v.country_code IS NULL, 'no_country_code', NULL),
        if(s.indicator_code IS NULL, 'unknown_indicator', NULL),
        if(NOT isfinite(obs_value), 'not_finite', NULL),
        if(isfinite(obs_value) AND NOT isnan(lowest_valid) AND obs_value < lowest_valid, 'below_range', NULL),
        if(isfinite(obs_value) AND NOT isnan(highest_valid) AND obs_value > highest_valid, 'above_range', NULL)
    ]) AS rule
    FROM panel_values v
    LEFT JOIN country_profiles p ON p.country_name = v.country_name
    LEFT JOIN indicator_specs s ON s.indicator_code = v.indicator_code)""",
    f"""SELECT {sql.SERIES_KEYS}, rule, count(*) AS cells, min(obs_year) AS first_year, max(obs_year) AS last_year
    FROM checks WHERE rule IS NOT NULL GROUP BY 1, 2, 3""",
)

RELEASE_DIFF = sql.build_statement(
    sql.TYPED_LONG,
    sql.PANEL,
    f"""incoming AS (
    SELECT {sql.CELL_KEYS}, {sql.finite_or_null("first(value ORDER BY row_id)")} AS value FROM typed GROUP BY {sql.CELL_KEYS})""",
    f"""SELECT {sql.CELL_KEYS},
        CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' WHEN o.value IS NULL THEN 'filled'
            WHEN n.value IS NULL THEN 'blanked' ELSE 'revised' END AS change,
        o.value AS old_value, n.value AS new_value
    FROM panel o FULL JOIN incoming n USING ({sql.CELL_KEYS})
    WHERE o.year IS NULL OR n.year IS NULL OR o.value IS DISTINCT FROM n.value""",
)

WIDE_LONG_RECONCILIATION = sql.build_statement(
    sql.WIDE_AS_LONG,
    sql.build_typed_ctes("wide_as_long", "wide_rows"),
    sql.build_typed_ctes("indicator_long", "long_rows"),
    *(
        f"""{layout}_cells AS (
    SELECT {sql.CELL_KEYS}, arg_min(value, row_id) AS value FROM {layout}_rows WHERE isfinite(value) GROUP BY ALL)"""
        for layout in ("wide", "long")
    ),
    f"""SELECT indicator_code, count(*) FILTER (w.value = l.value) AS equal_cells,
        count(*) FILTER (w.value <> l.value) AS differing_cells, count(*) - count(l.value) AS only_wide,
        count(*) - count(w.value) AS only_long, max(abs(w.value - l.value)) AS max_difference
    FROM wide_cells w FULL JOIN long_cells l USING ({sql.CELL_KEYS}) GROUP BY 1""",
)

COUNTRY_IDENTITY_GROUPS = sql.build_statement(
    sql.TYPED_LONG,
    """uses AS (
    SELECT country_name, nullif(country_code, '') AS code, count(*) AS row_count
    FROM all_typed WHERE country_name <> '' GROUP BY 1, 2),
sizes AS (SELECT country_name, sum(row_count)::BIGINT AS row_count FROM uses GROUP BY 1),
reach(country_name, other) AS (
    SELECT country_name, country_name FROM sizes
    UNION SELECT reach.country_name, b.country_name
    FROM reach JOIN uses a ON a.country_name = reach.other JOIN uses b ON b.code = a.code)""",
    """SELECT own.country_name, own.row_count, first(other ORDER BY theirs.row_count DESC, other) AS main_name,
        count(DISTINCT other) AS group_names, count(DISTINCT code) AS group_codes
    FROM sizes own JOIN reach USING (country_name)
    JOIN sizes theirs ON theirs.country_name = other JOIN uses ON uses.country_name = other
    GROUP BY 1, 2""",
)
