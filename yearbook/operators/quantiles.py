"""Exact medians and quantiles over groups of any size.

Groups known to be small are shuffled as arrays of values. For large groups, per-slice row counts identify the
slices that contain a requested position. Only those slices are shuffled, into a sort that can spill to disk.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.cells import quote_identifier
from yearbook.functions.measures import midpoint
from yearbook.operators.skew import IS_CUT, KEY, SLICE, RangeSlices
from yearbook.settings import SLICE_VALUES

# Maps a group's size to a zero-based index into its values, sorted ascending.
Position = Callable[[Column], Column]

_MEDIAN_POSITIONS = {
    "_low": lambda size: F.floor((size - 1) / 2),
    "_high": lambda size: F.floor(size / 2),
}

# This quantile selects the upper middle value for even counts, and the middle value for odd counts below 2 ** 39.
_ABOVE_HALF = 0.5 + 2**-40


def order_statistics(
    df: DataFrame, by: Sequence[str], value_col: str, positions: Mapping[str, Position]
) -> DataFrame:
    """Return each group's non-null count (`size`) and the value at each position, omitting all-null groups.

    Large inputs are scanned several times; call `materialise_if_large` first if they are expensive to compute.
    """
    non_null_df = df.select(*by, value_col).filter(F.col(value_col).isNotNull())
    max_array_size = SLICE_VALUES.get(df.sparkSession)
    slices = RangeSlices(non_null_df, by, F.col(value_col), max_array_size)
    if slices.slice_rows > max_array_size:
        return _pick_by_sorting(slices, positions, groups=F.lit(True))
    stats_df = _pick_from_arrays(slices.rows.filter(~F.col(IS_CUT)), by, positions)
    return (
        stats_df.unionByName(_pick_by_sorting(slices, positions, groups=F.col(IS_CUT)))
        if slices.any_cut
        else stats_df
    )


def _pick_from_arrays(
    df: DataFrame, by: Sequence[str], positions: Mapping[str, Position]
) -> DataFrame:
    groups = df.groupBy(*by).agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list(KEY)).alias("_values")
    )
    stat_cols = [
        F.get("_values", index_fn(F.col("size")).cast("int")).alias(name)
        for name, index_fn in positions.items()
    ]
    return groups.select(*by, "size", *stat_cols)


def _pick_by_sorting(
    slices: RangeSlices, positions: Mapping[str, Position], groups: Column
) -> DataFrame:
    sliced_df = slices.carry(
        _start=F.zeroifnull(F.sum(F.count("*")).over(slices.earlier)),
        _end=F.sum(F.count("*")).over(slices.across),
        _size=F.sum(F.count("*")).over(slices.all),
    )
    contains_position = (
        index_fn(F.col("_size")).between(F.col("_start"), F.col("_end") - 1)
        for index_fn in positions.values()
    )
    candidates_df = sliced_df.filter(
        groups & reduce(operator.or_, contains_position, ~F.col(IS_CUT))
    )
    # Pre-aggregate duplicates into counts, since a slice of equal values can be arbitrarily large.
    value_counts = candidates_df.groupBy(*slices.by, SLICE, "_start", "_size", KEY).agg(
        F.count("*").alias("_copies")
    )

    running_window = Window.partitionBy(*slices.by, SLICE).orderBy(KEY)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = value_counts.select(
        *slices.by,
        KEY,
        (F.zeroifnull("_start") + F.sum("_copies").over(running_window)).alias(
            "_reach"
        ),
        F.coalesce("_size", F.sum("_copies").over(full_window)).alias("size"),
    )
    cumulative_count = F.col("_reach")
    size = F.col("size")
    stat_cols = [
        F.min(F.when(cumulative_count > index_fn(size), F.col(KEY))).alias(name)
        for name, index_fn in positions.items()
    ]
    return cumulative_df.groupBy(*slices.by, size).agg(*stat_cols)


def quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `size` and the named quantiles, using linear interpolation between adjacent values."""
    positions, quantile_cols = {}, []
    for name, probability in probabilities.items():
        positions[f"_below_{name}"] = lambda size, probability=probability: F.floor(
            probability * (size - 1)
        )
        positions[f"_above_{name}"] = lambda size, probability=probability: F.ceil(
            probability * (size - 1)
        )
        lower = F.col(f"_below_{name}")
        upper = F.col(f"_above_{name}")
        weight = (probability * (F.col("size") - 1)) % 1
        interpolated = lower * (1 - weight) + upper * weight
        quantile_cols.append(
            F.when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return order_statistics(df, by, value_col, positions).select(
        *by, "size", *quantile_cols
    )


def medians(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median, omitting all-null groups. It is null if the middle values are -inf and +inf."""
    median = midpoint(F.col("_low"), F.col("_high"))
    return order_statistics(df, by, value_col, _MEDIAN_POSITIONS).select(
        *by, median.alias(output_col)
    )


def with_window_median(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group median to each row. Use only for groups known to be small.

    Spark's built-in `median` halves the middle values before adding them, so it differs from `midpoint` for extreme values.
    """
    middle_values = F.expr(
        f"percentile_disc(array(0.5D, {_ABOVE_HALF}D)) WITHIN GROUP (ORDER BY {quote_identifier(value_col)})"
    )
    middle_values_df = df.withColumn(
        output_col, middle_values.over(Window.partitionBy(*by))
    )
    return middle_values_df.withColumn(
        output_col, midpoint(F.col(output_col)[0], F.col(output_col)[1])
    )
