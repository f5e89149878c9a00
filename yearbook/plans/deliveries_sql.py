"""DuckDB SQL equivalents of the `deliveries` jobs."""

from yearbook.plans import shared_sql as sql
from yearbook.plans.extracts_sql import ranking_from

_FIELD = '("([^"]|"")*"|[^,"]*)'

_FILES = f"""lines AS (
    SELECT file_name, line_no, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        if(is_header AND starts_with(line_text, chr(65279)), substr(line_text, 2), line_text) AS record
    FROM extract_lines),
records AS (
    SELECT *, CASE WHEN regexp_full_match(record, '{_FIELD}(,{_FIELD})*') THEN [
            if(starts_with(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '{_FIELD},', 1)
        ] END AS fields
    FROM lines WHERE is_header OR record <> ''),
headers AS (SELECT file_name, coalesce(fields, []) AS header FROM records WHERE is_header),
layouts AS (
    SELECT *, len([h FOR h IN header IF regexp_full_match(h, '[0-9]+')]) AS year_columns,
        if(year_columns > 0 AND list_contains(header, 'Indicator Code'), 'wide', 'long') AS layout,
        ['Country Name', 'Country Code', 'Indicator Name', 'Indicator Code']
            || if(layout = 'long', ['Year', 'Value'], []) AS needed
    FROM headers),
files AS (
    SELECT *, [h FOR h IN needed IF NOT list_contains(header, h)] AS missing_headers,
        list_sort(list_distinct([h FOR h IN header IF h <> '' AND len([o FOR o IN header IF o = h]) > 1]))
            AS repeated_headers,
        len(missing_headers) + len(repeated_headers) = 0 AS accepted
    FROM layouts)"""


def _field_by_header(header: str) -> str:
    return sql.present(f"fields[list_position(header, '{header}')]")


_SCAN = f"""{_FILES},
scan AS (
    SELECT file_name, line_no, field_no,
        {_field_by_header("Country Name")} AS country_name, {_field_by_header("Country Code")} AS country_code,
        {_field_by_header("Indicator Name")} AS indicator_name, {_field_by_header("Indicator Code")} AS indicator_code,
        if(layout = 'wide', header[field_no], {_field_by_header("Year")}) AS year_text,
        {sql.present("fields[field_no]")} AS value_text
    FROM (
        SELECT *, unnest(range(1, len(header) + 1)) AS field_no FROM records JOIN files USING (file_name)
        WHERE accepted AND NOT is_header AND len(fields) <= len(header))
    WHERE regexp_full_match(header[field_no], if(layout = 'wide', '[0-9]+', 'Value')))"""

_TYPED = sql.build_typed_ctes(
    "(SELECT *, struct_pack(file_name, line_no, field_no) AS row_id FROM scan)"
)

TYPED_DELIVERIES = (_SCAN, _TYPED)

EXTRACT_HEADER_CHECK = sql.build_statement(
    _FILES,
    """SELECT file_name, layout, len(header) AS column_count, year_columns, missing_headers, repeated_headers,
        accepted, count(*) - 1 AS data_lines,
        CASE WHEN accepted THEN count(*) FILTER (fields IS NULL OR len(fields) > len(header)) END AS malformed_lines
    FROM files JOIN records USING (file_name) GROUP BY 1, 2, 3, 4, 5, 6, 7""",
)

EXTRACT_SCAN = sql.build_statement(_SCAN, "SELECT * FROM scan")

MALFORMED_LINE_QUARANTINE = sql.build_statement(
    _FILES,
    """SELECT file_name, line_no, if(fields IS NULL, 'broken_quoting', 'too_many_fields') AS reason,
        len(header) AS header_fields, len(fields) AS line_fields, record AS line_text
    FROM files JOIN records USING (file_name) WHERE accepted AND (fields IS NULL OR len(fields) > len(header))""",
)

EXTRACT_FOLDER_TO_RANKING = ranking_from(*TYPED_DELIVERIES)

RESUMABLE_EXTRACT_LOAD = sql.build_statement(
    _SCAN,
    _TYPED,
    f"""SELECT {sql.CELL_KEYS}, value, row_id.file_name AS file_name, row_id.line_no AS line_no FROM typed
    QUALIFY row_number() OVER (PARTITION BY {sql.CELL_KEYS} ORDER BY row_id) = 1""",
)
