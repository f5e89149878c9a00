"""Column expressions for formatting numbers and lists in reports."""

import sys
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format_shortest_digits(value: Column) -> Column:
    """Format an integer-valued double with the fewest significant digits that round-trip, right-padded with zeros."""
    candidates = [F.format_string(f"%.{digits - 1}e", value) for digits in (15, 16, 17)]
    shortest = F.coalesce(
        *(F.when(text.try_cast("double") == value, text) for text in candidates[:-1]),
        candidates[-1],
    )
    mantissa, exponent = (F.substring_index(shortest, "e", side) for side in (1, -1))
    return F.rpad(
        F.replace(mantissa, F.lit(".")),
        exponent.try_cast("int") + 1 + (value < 0).cast("int"),
        "0",
    )


def fixed(value: Column, decimals: int = 6) -> Column:
    """Format a double in fixed-point notation with exactly `decimals` decimal places and no negative zero.

    Ties round away from zero. Rounding applies to the shortest decimal representation, which Java 17 fails to produce
    for some values beyond 2 ** 53.
    """
    text = F.regexp_replace(
        F.format_string(f"%.{decimals}f", value), r"^-(?=[0.]+$)", ""
    )
    large_value_text = F.concat(
        _format_shortest_digits(value), F.lit(f"{0:.{decimals}f}"[1:])
    )
    return F.when(
        F.abs(value).between(2.0**53, sys.float_info.max), large_value_text
    ).when(value.isNotNull(), text)


def concat_ordered(text: Column, sort_key: Column, separator: str) -> Column:
    """Aggregate: concatenate a group's non-null strings in `sort_key` order. Use only for groups of bounded size."""
    entries = F.collect_list(F.struct(sort_key.alias("order"), text.alias("text")))
    return F.array_join(F.sort_array(entries)["text"], separator)


def format_template(template: str, **fields: Column | str) -> Column:
    """Fill a template's `{name}` placeholders from columns. The result is null if any substituted value is null."""
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        parts += [F.lit(literal_text), fields[name]] if name else [F.lit(literal_text)]
    return F.concat(*parts)


def markdown_text(text: Column) -> Column:
    """Replace line breaks with spaces and escape Markdown special characters."""
    return F.regexp_replace(F.translate(text, "\r\n", "  "), r"[\\`*_\[\]<>|]", r"\\$0")
