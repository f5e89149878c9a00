"""DuckDB reference queries for the jobs in `audits`."""

from yearbook.plans import shared_sql as sql
from yearbook.plans.deliveries_sql import TYPED_DELIVERIES
from yearbook.plans.extracts_sql import LONG_CSV_TO_RANKING, ranking_from

RANKING_LINEAGE = sql.build_statement(
    *TYPED_DELIVERIES,
    sql.CLEAN,
    f"""ends AS (
    SELECT *, 'first' AS endpoint FROM clean QUALIFY year = min(year) OVER (PARTITION BY {sql.SERIES_KEYS})
    UNION ALL SELECT *, 'last' FROM clean QUALIFY year = max(year) OVER (PARTITION BY {sql.SERIES_KEYS}))""",
    f"series AS (SELECT {sql.SERIES_KEYS}, count(value) AS in_series FROM typed GROUP BY ALL)",
    "years AS (SELECT indicator_code, year, count(value) AS in_year FROM series_filled GROUP BY ALL)",
    f"cells AS (SELECT {sql.CELL_KEYS}, list(value) AS delivered FROM typed GROUP BY ALL)",
    f"""SELECT {sql.SERIES_KEYS}, endpoint, year, value, row_id.file_name AS file_name, row_id.line_no AS line_no, origin,
        CASE origin WHEN 'series_median' THEN in_series WHEN 'year_median' THEN in_year END AS median_inputs,
        len([other FOR other IN delivered IF other <> value]) AS overruled
    FROM ends JOIN series USING ({sql.SERIES_KEYS}) JOIN years USING (indicator_code, year) JOIN cells USING ({sql.CELL_KEYS})
    WHERE {sql.IN_CATALOG}""",
)

_RANKING_WITH_NAMELESS_ROWS = ranking_from(
    sql.build_typed_ctes("indicator_long", "named"),
    """typed AS (
    SELECT * REPLACE (coalesce(country_name, 'nan') AS country_name) FROM all_named WHERE year IS NOT NULL)""",
)

NAMELESS_ROWS_AUDIT = sql.build_statement(
    sql.build_typed_ctes("indicator_long", "raw"),
    f"""nameless AS (
    SELECT 'nan' AS country_name, indicator_code, count(*) AS renamed FROM all_raw
    WHERE all_raw.country_name IS NULL AND year IS NOT NULL AND {sql.IN_CATALOG} GROUP BY indicator_code)""",
    *(
        f"""{run} AS (
    SELECT {sql.SERIES_KEYS}, crescimento_percentual AS {run}_percent, ranking_crescimento AS {run}_rank FROM ({ranking}))"""
        for run, ranking in (
            ("dropped", LONG_CSV_TO_RANKING),
            ("kept", _RANKING_WITH_NAMELESS_ROWS),
        )
    ),
    f"""SELECT {sql.SERIES_KEYS}, coalesce(renamed, 0) AS nameless_rows,
        dropped_percent, dropped_rank, kept_percent, kept_rank
    FROM dropped FULL JOIN kept USING ({sql.SERIES_KEYS}) FULL JOIN nameless USING ({sql.SERIES_KEYS})
    WHERE renamed > 0 OR dropped_percent IS DISTINCT FROM kept_percent OR dropped_rank IS DISTINCT FROM kept_rank""",
)

OUTDATED_REPORTS = sql.build_statement(
    sql.REVISED,
    """asked AS (
    SELECT DISTINCT request_id, requested_at, focus_country,
        unnest(list_append(coalesce(peer_countries, []), focus_country)) AS country_name
    FROM report_requests)""",
    f"""versions AS (
    SELECT {sql.CELL_KEYS}, value, issued_at, revision_id, received_at FROM revisions
    UNION ALL SELECT {sql.CELL_KEYS}, value, NULL, NULL, NULL FROM panel)""",
    f"""known AS (
    SELECT request_id, focus_country, {sql.CELL_KEYS}, coalesce(received_at <= requested_at, true) AS is_known,
        if(is_known, versions.value, NULL) AS seen
    FROM asked JOIN versions USING (country_name) WHERE {sql.IN_CATALOG}
    QUALIFY row_number() OVER (
        PARTITION BY request_id, {sql.CELL_KEYS}
        ORDER BY is_known DESC, issued_at DESC NULLS LAST, revision_id DESC) = 1)""",
    f"""reported AS (
    SELECT request_id, focus_country, {sql.SERIES_KEYS}, {sql.endpoint_growth_percent("seen")} AS reported_percent
    FROM known GROUP BY 1, 2, 3, 4)""",
    f"""SELECT request_id, {sql.SERIES_KEYS}, country_name IS NOT DISTINCT FROM focus_country AS is_focus,
        reported_percent, {sql.growth_class("reported_percent")} AS reported_class,
        crescimento_percentual AS current_percent, {sql.growth_class("crescimento_percentual")} AS current_class
    FROM reported LEFT JOIN revised_ranking USING ({sql.SERIES_KEYS}) WHERE reported_class <> current_class""",
)
