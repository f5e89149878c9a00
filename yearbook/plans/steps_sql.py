"""DuckDB SQL equivalents of the `steps` jobs."""

from yearbook.plans import shared_sql as sql
from yearbook.schema import ID_COLUMNS, SOURCE_HEADERS

_RAW_FIELDS = [*ID_COLUMNS, "year_text", "value_text", "footnote"]
_ENDPOINTS = f"{sql.SERIES_KEYS}, ano_inicial, ano_final, valor_inicial, valor_final"


def _raw_fields_as(aliases: list[str]) -> str:
    return ", ".join(
        f'{sql.present(field)} AS "{alias}"'
        for field, alias in zip(_RAW_FIELDS, aliases)
    )


def _with_cleaning_ctes(query: str) -> str:
    return sql.build_statement(sql.TYPED_LONG, sql.CLEAN, query)


SCAN_CSV = f"SELECT {_raw_fields_as([*SOURCE_HEADERS, 'Footnote'])} FROM indicator_long"

SINK_CSV = sql.build_statement(sql.PANEL, f"SELECT {sql.CELL_KEYS}, value FROM panel")

RENAME_COLUMNS = f"SELECT {_raw_fields_as([*SOURCE_HEADERS.values(), 'Footnote'])} FROM indicator_long"

UNPIVOT_YEARS = sql.build_statement(
    sql.WIDE_AS_LONG,
    f"SELECT row_id, {sql.IDS}, year_text::BIGINT AS year, value_text FROM wide_as_long",
)

PIVOT_YEARS = sql.build_statement(
    sql.PANEL, f"SELECT {sql.SERIES_KEYS}, {sql.YEAR_COLUMNS} FROM panel GROUP BY 1, 2"
)

DROP_EMPTY_ROWS = f"""
    SELECT * FROM (SELECT row_id, {_raw_fields_as([*SOURCE_HEADERS.values(), "footnote"])} FROM indicator_long)
    WHERE coalesce({sql.IDS}, year, value, footnote) IS NOT NULL"""

COERCE_NUMERIC = f"""
    SELECT row_id, {sql.number("year_text")} AS year, {sql.number("value_text")} AS value FROM indicator_long"""

TRIM_TEXT = sql.build_statement(
    sql.TYPED_LONG, f"SELECT row_id, {sql.IDS} FROM all_typed"
)

CAST_YEAR = sql.build_statement(sql.TYPED_LONG, "SELECT row_id, year FROM all_typed")

DROP_NULL_KEYS = sql.build_statement(
    sql.WIDE_AS_LONG,
    sql.build_typed_ctes("wide_as_long"),
    f"SELECT row_id, {sql.CELL_KEYS}, value FROM typed",
)

TYPED_OBSERVATIONS = sql.build_statement(sql.TYPED_LONG, "SELECT * FROM typed")

IMPUTE_SERIES_MEDIAN = _with_cleaning_ctes(
    f"SELECT row_id, {sql.CELL_KEYS}, value FROM series_filled"
)

IMPUTE_PERIOD_MEDIAN = _with_cleaning_ctes(
    f"SELECT row_id, {sql.CELL_KEYS}, value FROM filled"
)

DROP_UNFILLED = f"{IMPUTE_PERIOD_MEDIAN} WHERE value IS NOT NULL"

DEDUP_KEEP_FIRST = f"{TYPED_OBSERVATIONS} WHERE row_id IN (SELECT min(row_id) FROM typed GROUP BY {sql.CELL_KEYS})"

CLEAN_PANEL = _with_cleaning_ctes(f"SELECT {sql.IDS}, year, value FROM clean")

FILTER_INDICATORS = sql.build_statement(
    sql.PANEL, f"SELECT {sql.CELL_KEYS}, value FROM panel WHERE {sql.IN_CATALOG}"
)

LABEL_INDICATORS = sql.build_statement(
    sql.PANEL,
    f"SELECT {sql.CELL_KEYS}, value, indicador_amigavel FROM panel LEFT JOIN indicator_catalog USING (indicator_code)",
)

SELECT_INDICATORS = sql.build_statement(
    sql.PANEL, "SELECT * FROM panel JOIN indicator_catalog USING (indicator_code)"
)

FLAG_ENDPOINTS = sql.build_statement(
    sql.STANDINGS,
    f"""SELECT observed.*, first_year, last_year, year = first_year AS is_first, year = last_year AS is_last
    FROM observed JOIN standings USING ({sql.SERIES_KEYS})""",
)

SERIES_ENDPOINTS = sql.build_statement(sql.RANKING, f"SELECT {_ENDPOINTS} FROM ranking")

GROWTH_ABSOLUTE = sql.build_statement(
    sql.RANKING, f"SELECT {_ENDPOINTS}, crescimento_absoluto FROM ranking"
)

GROWTH_PERCENT = sql.build_statement(
    sql.RANKING, f"SELECT {_ENDPOINTS}, crescimento_percentual FROM ranking"
)

RANK_GROWTH = sql.build_statement(
    sql.RANKING,
    f"SELECT {sql.SERIES_KEYS}, crescimento_percentual, ranking_crescimento FROM ranking",
)

SORT_PANEL = f"{SINK_CSV} ORDER BY indicator_code, country_name, year"

SORT_RANKING = f"{RANK_GROWTH} ORDER BY indicator_code, ranking_crescimento NULLS LAST, country_name"

PREVIEW_RANKING = f"{SORT_RANKING} LIMIT 10"
