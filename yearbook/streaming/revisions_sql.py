"""DuckDB SQL reference queries for the final results of the streaming jobs in `revisions`."""

from yearbook.plans import shared_sql as sql

STREAM_REVISION_UPSERT = sql.build_statement(
    sql.REVISIONS,
    f"""SELECT {sql.CELL_KEYS}, value, change_kind = 'withdraw' AS withdrawn, revision_id, issued_at, counted.revisions
    FROM winners JOIN (SELECT {sql.CELL_KEYS}, count(*) AS revisions FROM revisions GROUP BY ALL) counted
        USING ({sql.CELL_KEYS})""",
)

STREAM_GROWTH_MONITOR = sql.build_statement(
    sql.RANKING,
    sql.REVISED,
    f"""SELECT {sql.SERIES_KEYS}, n.ano_inicial AS first_year, n.ano_final AS last_year,
        n.crescimento_percentual AS growth_percent,
        {sql.growth_class("n.crescimento_percentual")} AS growth_class,
        {sql.growth_class("o.crescimento_percentual")} AS old_class
    FROM (SELECT DISTINCT {sql.SERIES_KEYS} FROM revisions)
    LEFT JOIN revised_ranking n USING ({sql.SERIES_KEYS}) LEFT JOIN ranking o USING ({sql.SERIES_KEYS})""",
)

STREAM_REVISION_ACTIVITY = sql.build_statement(
    sql.REVISIONS,
    """SELECT issued_at::DATE AS issue_date, indicator_code, count(*) AS revisions,
        count(*) FILTER (change_kind = 'withdraw') AS withdrawals,
        count(*) FILTER (received_at > issued_at + INTERVAL 24 HOUR) AS late_revisions,
        max(received_at) AS last_received_at
    FROM revisions GROUP BY 1, 2""",
)

STREAM_REVISION_ALERTS = sql.build_statement(
    sql.OBSERVED,
    sql.REVISIONS,
    f"""SELECT revision_id, {sql.CELL_KEYS}, r.value AS new_value, o.value AS stored_value,
        (r.value < {sql.nan_to_null("lowest_valid")} OR r.value > {sql.nan_to_null("highest_valid")}) IS TRUE AS out_of_range,
        (abs(r.value - o.value) > 0.1::DOUBLE * abs(o.value)) IS TRUE AS large_change
    FROM revisions r LEFT JOIN observed o USING ({sql.CELL_KEYS}) LEFT JOIN indicator_specs USING (indicator_code)
    WHERE out_of_range OR large_change""",
)
