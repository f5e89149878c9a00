"""Column expressions for parsing CSV records.

In strict mode, a field either contains no commas or quotes, or is fully quoted with embedded quotes doubled. Lenient
mode follows Python's `csv`: a quote is special only at the start of a field, and text after the closing quote is kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = f'"{_QUOTED_CONTENT}"|[^,"]*+'
_FIELD_CONTENT = f'"?+((?<="){_QUOTED_CONTENT}|[^,]*+)"?+,'
_LENIENT_FIELD = f'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_LENIENT_CONTENT = f'(?:"(?=[^"]*+",))?+((?<=")[^"]*+|{_LENIENT_FIELD})"?+,'
_UNCLOSED_QUOTE = rf'(?:{_LENIENT_FIELD},)*+"{_QUOTED_CONTENT}\z'


def is_well_quoted(record: Column) -> Column:
    """Check whether every field in a record follows the strict quoting rules."""
    return ~record.contains('"') | record.rlike(rf"\A(?>{_FIELD})(?:,(?>{_FIELD}))*+\z")


def count_fields(record: Column) -> Column:
    """Count the fields that `split_fields` would return, without extracting them."""
    stripped = F.when(
        record.contains('"'), F.regexp_replace(record, '"[^"]*+"', "")
    ).otherwise(record)
    return F.when(is_well_quoted(record), F.size(F.split(stripped, ",")).cast("bigint"))


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Return null if it violates the strict quoting rules."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_well_quoted(record), fields
    )


def unquoted(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by `split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def split_fields_lenient(record: Column) -> Column:
    """Split a record into unescaped fields in lenient mode. The record must not end inside a quoted field."""

    def unquote_field(field: Column) -> Column:
        """Unquote a field. The regex has already handled fields whose only quotes are the enclosing pair."""
        content, suffix = (
            F.regexp_extract(field, f'(?s)"({_QUOTED_CONTENT})"(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            field.startswith('"'), F.concat(unquoted(content), suffix)
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_LENIENT_CONTENT), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote_field)).otherwise(
        F.split(record, ",")
    )


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field in lenient mode.

    If the last quote follows ordinary text, no field is open regardless of earlier input, so most lines skip the regex.
    """
    last_quote_offset = (
        F.octet_length(line) - F.octet_length(F.substring_index(line, '"', -1)) - 1
    )
    follows_text = (last_quote_offset > 0) & ~F.substring(
        line.cast("binary"), last_quote_offset, 1
    ).isin(b",", b'"')
    pattern = (
        rf'\A{_QUOTED_CONTENT}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE})'
        if starts_in_quotes
        else rf"\A{_UNCLOSED_QUOTE}"
    )
    return F.when(~line.contains('"'), starts_in_quotes).otherwise(
        ~follows_text & line.rlike(pattern)
    )
