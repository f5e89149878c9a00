"""DuckDB reference queries for the `revisions` jobs."""

from yearbook.plans import shared_sql as sql

REVISION_MERGE = sql.build_statement(sql.REVISED, "SELECT * FROM revised")

RANKING_REFRESH = sql.build_statement(
    sql.RANKING,
    sql.REVISED,
    f"""SELECT {sql.SERIES_KEYS}, o.crescimento_percentual AS old_percent, o.ranking_crescimento AS old_rank,
        n.crescimento_percentual AS new_percent, n.ranking_crescimento AS new_rank,
        old_rank - new_rank AS places_gained
    FROM ranking o FULL JOIN revised_ranking n USING ({sql.SERIES_KEYS}) WHERE {sql.IN_CATALOG}""",
)

CELL_VERSION_HISTORY = sql.build_statement(
    sql.OBSERVED,
    sql.REVISIONS,
    f"""SELECT revision_id, {sql.CELL_KEYS}, row_number() OVER cell AS version, change_kind, r.value,
        if(row_number() OVER cell = 1, observed.value, lag(r.value) OVER cell) AS previous_value,
        issued_at AS valid_from, lead(issued_at) OVER cell AS valid_to, valid_to IS NULL AS is_current
    FROM revisions r LEFT JOIN observed USING ({sql.CELL_KEYS})
    WINDOW cell AS (PARTITION BY {sql.CELL_KEYS} ORDER BY issued_at, revision_id)""",
)

RANKING_BY_VINTAGE = sql.build_statement(
    sql.OBSERVED,
    sql.REVISIONS,
    f"""quarters AS (SELECT DISTINCT date_trunc('quarter', received_at)::DATE AS quarter_start FROM revisions),
known AS (
    SELECT * FROM quarters JOIN (FROM revisions UNION ALL BY NAME FROM observed)
        ON received_at IS NULL OR received_at < quarter_start + INTERVAL 3 MONTH
    WHERE {sql.IN_CATALOG}
    QUALIFY row_number() OVER (
        PARTITION BY quarter_start, {sql.CELL_KEYS} ORDER BY issued_at DESC NULLS LAST, revision_id DESC) = 1),
vintages AS (
    SELECT quarter_start, {sql.SERIES_KEYS}, max(year) AS last_year,
        {sql.endpoint_growth_percent("value")} AS growth_percent
    FROM known WHERE value IS NOT NULL GROUP BY 1, 2, 3)""",
    f"SELECT *, {sql.rank('growth_percent', 'quarter_start, indicator_code')} AS growth_rank FROM vintages",
)

REVISION_BIAS = sql.build_statement(
    sql.OBSERVED,
    sql.REVISIONS,
    f"""changes AS (
    SELECT indicator_code, winners.value AS revised, observed.value AS published
    FROM winners LEFT JOIN observed USING ({sql.CELL_KEYS}))""",
    """SELECT indicator_code, count(*) AS revised_cells,
        count(*) FILTER (published IS NULL AND revised IS NOT NULL) AS values_added,
        count(*) FILTER (published IS NOT NULL AND revised IS NULL) AS values_removed,
        count(*) FILTER (revised > published) AS values_raised, count(*) FILTER (revised < published) AS values_lowered,
        avg(revised - published) AS mean_revision, avg(abs(revised - published)) AS mean_absolute_revision,
        sum(abs(revised - published)) / nullif(sum(abs(published)) FILTER (revised IS NOT NULL), 0) AS relative_revision
    FROM changes GROUP BY 1""",
)
