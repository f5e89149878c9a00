"""DuckDB SQL equivalents of the `extracts` jobs."""

from yearbook.plans import shared_sql as sql

_TYPED_WIDE = (sql.WIDE_AS_LONG, sql.build_typed_ctes("wide_as_long"))


def ranking_from(*typed_ctes: str) -> str:
    return sql.build_statement(
        *typed_ctes,
        sql.CLEAN,
        sql.build_ranking_ctes("clean"),
        f"SELECT * FROM ranking WHERE {sql.IN_CATALOG}",
    )


WIDE_CSV_TO_RANKING = ranking_from(*_TYPED_WIDE)

LONG_CSV_TO_RANKING = ranking_from(sql.TYPED_LONG)

CLEAN_WIDE_PANEL = sql.build_statement(
    *_TYPED_WIDE, sql.CLEAN, f"SELECT {sql.IDS}, year, value FROM clean"
)

CLEAN_LONG_PANEL = sql.build_statement(
    sql.TYPED_LONG,
    sql.CLEAN,
    f"""SELECT {sql.IDS}, year, value, {sql.present("footnote")} AS footnote
    FROM clean JOIN (SELECT row_id, footnote FROM indicator_long) USING (row_id)""",
)
