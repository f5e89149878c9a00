"""Clean a raw text extract into a typed, imputed and deduplicated panel."""

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from yearbook.functions.cells import (
    MISSING_TOKENS,
    column,
    null_if_missing,
    parse_number,
    trim_whitespace,
    truncate_year,
)
from yearbook.functions.measures import nan_to_null
from yearbook.operators.impute import drop_unfilled, impute_observations
from yearbook.operators.reshape import (
    is_wide,
    rename_columns,
    unpivot_years,
    year_columns,
)
from yearbook.operators.skew import first_row_per_key
from yearbook.schema import (
    OBSERVATION_KEY,
    ID_COLUMNS,
    ID_HEADERS,
    INPUT_ORDER,
    SERIES_KEY,
    SOURCE_HEADERS,
)


def require_columns(columns: Sequence[str]) -> None:
    """Raise ValueError if a column required by the extract's layout is missing. Accepts source headers or panel names."""
    required = ID_HEADERS if is_wide(columns) else SOURCE_HEADERS
    missing = [
        header
        for header in required
        if header not in columns and SOURCE_HEADERS[header] not in columns
    ]
    if missing:
        raise ValueError(f"Missing required column: {', '.join(missing)}")


def mask_missing(
    df: DataFrame, tokens: Collection[str] = MISSING_TOKENS, skip: Collection[str] = ()
) -> DataFrame:
    """Replace missing-value tokens with null in all string columns except those in `skip`."""
    if not tokens:
        return df
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in skip
    ]
    literals = [F.lit(token) for token in tokens]
    return df.withColumns(
        {name: null_if_missing(column(name), literals) for name in string_cols}
    )


def mask_missing_tokens(raw: DataFrame) -> DataFrame:
    """Nullify missing-value tokens in a raw extract. Year columns are skipped, since no token parses as a number."""
    return mask_missing(raw, skip=year_columns(raw.columns))


def drop_empty_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where all of `cols` are null. Defaults to every column except the input order."""
    cols = cols or [name for name in df.columns if name != INPUT_ORDER]
    return df.filter(reduce(operator.or_, (column(name).isNotNull() for name in cols)))


def coerce_numeric(df: DataFrame, cols: Sequence[str] = ("year", "value")) -> DataFrame:
    """Cast columns to double. Unparseable values and NaN become null."""

    def to_double(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            return nan_to_null(column(name).cast("double"))
        return parse_number(column(name).cast("string"))

    return df.withColumns({name: to_double(name) for name in cols})


def cast_year(df: DataFrame, period: str = "year") -> DataFrame:
    """Cast the year to bigint, truncating toward zero: `2012.7` becomes 2012."""
    if isinstance(df.schema[period].dataType, IntegralType):
        return df.withColumn(period, column(period).cast("bigint"))
    return coerce_numeric(df, [period]).withColumn(
        period, truncate_year(column(period))
    )


def trim_text(
    df: DataFrame, cols: Sequence[str] = ID_COLUMNS, null_text: str | None = None
) -> DataFrame:
    """Cast columns to string and trim whitespace. Nulls are replaced with `null_text` if it is given."""
    return df.withColumns(
        {
            name: F.coalesce(
                trim_whitespace(column(name).cast("string")), F.lit(null_text)
            )
            for name in cols
        }
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Drop rows with a null in any of `keys`."""
    return df.dropna(subset=list(keys))


def null_key_reason() -> Column:
    """Return the reason `drop_null_keys` rejects a row, or null if the row is valid."""
    return (
        F.when(F.col("country_name").isNull(), "no_country")
        .when(F.col("indicator_code").isNull(), "no_indicator")
        .when(F.col("year").isNull(), "bad_year")
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row. Task size stays bounded even for skewed keys."""
    order_cols = [order_by] if isinstance(order_by, str) else order_by
    return first_row_per_key(df, keys, [column(name) for name in order_cols])


def parse_extract(
    raw: DataFrame, keep: Sequence[str] = (), null_text: str | None = None
) -> DataFrame:
    """Parse a wide or long extract into one typed row per observation, including rows with null keys.

    A long extract keeps its extra columns; a wide one keeps those named in `keep`.
    """
    require_columns(raw.columns)
    return (
        rename_columns(raw)
        .transform(trim_text, null_text=null_text)
        .transform(unpivot_years, [*ID_COLUMNS, *keep], "year", "value")
        .transform(coerce_numeric, ["value"])
        .transform(cast_year)
    )


def typed_observations(
    raw: DataFrame, keep: Sequence[str] = (), null_text: str | None = None
) -> DataFrame:
    """Return typed observations that have a country, indicator and year. Null values and duplicates are retained."""
    require_columns(raw.columns)
    # Filter null IDs before trimming, because a filter on the trimmed columns would evaluate the trim twice.
    filtered = (
        raw
        if null_text is not None
        else drop_null_keys(rename_columns(raw), SERIES_KEY)
    )
    return drop_null_keys(parse_extract(filtered, keep, null_text), ["year"])


def clean_panel(
    raw: DataFrame, order_by: str | None = None, null_text: str | None = None
) -> DataFrame:
    """Parse an extract, impute missing values, drop remaining nulls and deduplicate on the observation key.

    Duplicates count toward both medians, and the first row is kept even if its value was imputed. Rows are
    ordered by the `order_by` column, which is then dropped; it defaults to the input order recorded by
    `scan_csv`. If neither is available, rows are ordered by the remaining columns to keep the result deterministic.
    """
    if order_by is None and INPUT_ORDER in raw.columns:
        order_by = INPUT_ORDER
    order_cols = [order_by] if order_by else []
    imputed = drop_unfilled(
        impute_observations(typed_observations(raw, order_cols, null_text))
    )
    panel_cols = [*ID_COLUMNS, "year", "value"]
    output_cols = [
        *panel_cols,
        *(name for name in imputed.columns if name not in (*panel_cols, *order_cols)),
    ]
    return dedup_keep_first(imputed, OBSERVATION_KEY, order_cols or output_cols).select(
        *map(column, output_cols)
    )
