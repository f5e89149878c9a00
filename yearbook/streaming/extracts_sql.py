"""DuckDB SQL queries that reproduce the final results of the streaming jobs in `extracts`."""

from yearbook.plans import shared_sql as sql
from yearbook.plans.extracts_sql import ranking_from

STREAM_EXTRACT_INGEST = sql.build_statement(
    sql.TYPED_LONG,
    """SELECT a.indicator_code, a.year, count(t.row_id) AS accepted, count(*) - count(t.row_id) AS rejected,
        count(t.row_id) - count(t.value) AS missing_values,
        min(t.value) FILTER (isfinite(t.value)) AS min_value, max(t.value) FILTER (isfinite(t.value)) AS max_value
    FROM all_typed a LEFT JOIN typed t ON t.row_id = a.row_id GROUP BY 1, 2""",
)

STREAM_EXTRACT_RANKING = ranking_from(sql.TYPED_LONG)
