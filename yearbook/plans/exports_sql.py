"""DuckDB SQL equivalents of the `exports` jobs."""

from yearbook.plans import shared_sql as sql

WIDE_CSV_EXPORT = sql.build_statement(
    sql.PANEL,
    f"""SELECT country_name, last(country_code ORDER BY year) AS country_code,
        last(indicator_name ORDER BY year) AS indicator_name, indicator_code, {sql.YEAR_COLUMNS}
    FROM panel GROUP BY {sql.SERIES_KEYS}""",
)

SORTED_PANEL_EXPORT = sql.build_statement(
    sql.PANEL,
    "SELECT row_number() OVER (ORDER BY indicator_code, country_name, year) AS position, * FROM panel",
)
