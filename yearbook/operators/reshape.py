"""Convert between wide format (one column per year) and long format (one row per observation)."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.measures import by_year
from yearbook.schema import ID_HEADERS, SOURCE_HEADERS


def year_columns(columns: Sequence[str]) -> list[str]:
    """Return the column names that contain only digits, which excludes tagged names such as `2010 [YR2010]`."""
    return [name for name in columns if name.isascii() and name.isdigit()]


def is_wide(columns: Sequence[str]) -> bool:
    """Return whether the columns indicate wide format: year columns plus an indicator code."""
    return bool(year_columns(columns)) and not {
        "Indicator Code",
        "indicator_code",
    }.isdisjoint(columns)


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = SOURCE_HEADERS
) -> DataFrame:
    """Rename columns that exactly match a key in `mapping`, ignoring unmatched keys."""
    names = [mapping.get(name, name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def unpivot_years(
    df: DataFrame,
    id_cols: Sequence[str] = ID_HEADERS,
    period: str = "Year",
    value: str = "Value",
) -> DataFrame:
    """Unpivot year columns into rows. Long-format input is returned unchanged.

    Null values are kept for imputation. Columns other than IDs and years are dropped.
    """
    if not is_wide(df.columns):
        return df
    # Unlike `unpivot`, this parses each column name once at planning time rather than once per value.
    year_cols = year_columns(df.columns)
    years = F.expr(
        f"array({', '.join(name if int(name) < 2**63 else 'NULL' for name in year_cols)})"
    )
    dtypes = {dtype for name, dtype in df.dtypes if name in year_cols}
    # With mixed string and numeric columns, Spark would coerce the strings to numbers and fail on malformed values.
    value_template = (
        "string(`{}`)" if "string" in dtypes and len(dtypes) > 1 else "`{}`"
    )
    values = F.expr(f"array({', '.join(map(value_template.format, year_cols))})")
    exploded_df = df.select(*id_cols, F.posexplode(values).alias(period, value))
    return exploded_df.withColumn(period, years.cast("array<bigint>")[F.col(period)])


def pivot_years(
    df: DataFrame,
    id_cols: Sequence[str],
    years: Iterable[int],
    latest: Sequence[str] = (),
) -> DataFrame:
    """Pivot a panel's years into columns. Missing years are null, and multiple values for a year raise an error.

    The `latest` columns are taken from each group's most recent year. A single aggregation does both, whereas
    `pivot` would need two shuffles and a join.
    """
    latest_aggs = [F.max_by(name, "year").alias(name) for name in latest]
    series = df.groupBy(*id_cols).agg(*latest_aggs, by_year().alias("_cells"))
    return series.selectExpr(
        "*", *(f"_cells[{year:d}] AS `{year:d}`" for year in years)
    ).drop("_cells")
