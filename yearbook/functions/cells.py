"""Column expressions for cleaning and parsing raw field values."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and statistics packages. They are matched before trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace (the highest code point is U+3000) plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# A cast alone would also accept `1d`, `0x1p3` and `NaN`.
_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)


def quote_identifier(header: str) -> str:
    """Quote a column header, which may contain dots or backticks, as a SQL identifier."""
    escaped = header.replace("`", "``")
    return f"`{escaped}`"


def column(header: str) -> Column:
    """Return the column named by a raw file header."""
    return F.col(quote_identifier(header))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that downstream filters do not recompute it."""
    return F.explode(F.array(expr))


def null_if_missing(
    text: Column, tokens: Collection[str | Column] = MISSING_TOKENS
) -> Column:
    """Replace text that exactly matches one of `tokens` with null."""
    return F.when(~text.isin(*tokens), text)


def _last_byte_between(text: Column, lower: bytes, upper: bytes) -> Column:
    return F.substring(text.cast("binary"), -1, 1).between(F.lit(lower), F.lit(upper))


def trim_whitespace(text: Column) -> Column:
    """Trim all leading and trailing whitespace; Spark's default `trim` removes only spaces.

    Trimming a character set is slow, so it is skipped for text that starts and ends with visible ASCII.
    """
    is_trimmed = text.between("!", "~") & _last_byte_between(text, b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def parse_number(text: Column) -> Column:
    """Parse a decimal number or infinity as a double, returning null for anything else.

    Most numbers start with 1-9 and end in a digit. These skip the regex, as the cast is strict enough and much faster.
    """
    is_safe_to_cast = (text >= "1") & _last_byte_between(text, b"0", b"9")
    return F.when(
        is_safe_to_cast | text.rlike(_NUMBER_PATTERN), text.try_cast("double")
    )


def truncate_year(number: Column) -> Column:
    """Truncate a double toward zero, returning null on 64-bit overflow. The cast alone would accept 2**63."""
    return F.when(number < 2.0**63, number.try_cast("bigint"))
