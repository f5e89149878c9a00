"""Skew handling for groups that are too large for a single task.

A single indicator, series or frequently revised cell may account for much of a table. Such groups are detected by
sampling. They are salted for joins (`skew_join`) and range-partitioned by sort key for ordered operations
(`RangeSlices`). Sampling only affects partitioning, never the results.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.cells import column
from yearbook.operators.sizing import is_small, prevent_auto_broadcast, sort_task_count
from yearbook.settings import SLICE_ROWS
from yearbook.sources.scratch import materialize

# Slice size grows to keep the slice count within this limit, which bounds every broadcast in this module.
MAX_SLICES = 2**17
SAMPLES_PER_SLICE = 32

GROUP = "_group"
KEY = "_key"
IS_CUT = "_is_cut"
SLICE = "_slice"
_SALT = "_salt"


def _sample_rows(df: DataFrame, slice_rows: int) -> tuple[DataFrame, int]:
    """Return a sample of `df` and the number of sampled rows that represent one slice."""
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    return df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice


def _salt(df: DataFrame, num_salts: Column) -> Column:
    """Compute a deterministic salt from a row's contents and partition ID.

    Unlike a random salt, it is stable across task retries, while still distributing duplicate rows.
    """
    hashable_cols = [column(name) for name, dtype in df.dtypes if "map<" not in dtype]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts)


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hot keys, each with a salt count (`_salts`) that gives about one slice of rows per salt.

    Keys outside the top `MAX_SLICES` each hold less than 1 / `MAX_SLICES` of the rows and are joined unsalted.
    """
    sample_df, samples_per_slice = _sample_rows(
        rows.select(*on), SLICE_ROWS.get(rows.sparkSession)
    )
    salt_counts = sample_df.groupBy(F.struct(*on).alias(GROUP)).agg(
        F.ceil(F.count("*") / samples_per_slice).alias("_salts")
    )
    return materialize(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_SLICES)
    )


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `rows`, whose join keys may be skewed, to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise, an extra scan of the join keys in `rows` detects hot keys.
    These are salted, and only their lookup rows are replicated.
    """
    on = list(on)
    if is_small(lookup_df):
        return rows.join(F.broadcast(lookup_df), on, how)
    lookup_df = prevent_auto_broadcast(lookup_df)
    if is_small(rows) or (hot_keys := _find_hot_keys(rows, on)).isEmpty():
        return rows.join(lookup_df, on, how)

    hot_keys = F.broadcast(hot_keys)
    is_hot = F.struct(*on) == F.col(GROUP)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = rows.join(hot_keys, is_hot, "left").withColumn(
        _SALT, _salt(rows, num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, is_hot, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(GROUP, "_salts")
        .join(replicated_df.drop(GROUP, "_salts"), [*on, _SALT], how)
        .drop(_SALT)
    )


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to `order`, handling skewed keys.

    Large inputs are scanned up to four times, and are repartitioned into bounded partitions before sorting.
    Hot keys are first salted and reduced to one row per salt.
    """

    def keep_first_row(df: DataFrame, *by: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")

    if not keys or is_small(rows):
        return keep_first_row(rows, *keys)
    num_partitions = sort_task_count(rows)
    if not (hot_keys := _find_hot_keys(rows, keys)).isEmpty():
        hot_keys = F.broadcast(hot_keys)
        is_hot = F.struct(*keys) == F.col(GROUP)
        salted_df = (
            rows.join(hot_keys, is_hot)
            .withColumn(_SALT, _salt(rows, F.col("_salts")))
            .drop(GROUP, "_salts")
        )
        first_per_salt = keep_first_row(
            salted_df.repartition(num_partitions, *keys, _SALT), *keys, _SALT
        ).drop(_SALT)
        rows = rows.join(hot_keys, is_hot, "left_anti").union(first_per_salt)
    return keep_first_row(rows.repartition(num_partitions, *keys), *keys)


def with_count_below(
    df: DataFrame, bounds_col: str, key: str, max_length: int, name: str
) -> DataFrame:
    """Add the number of elements in the ascending array `bounds_col` that are less than `key`.

    The binary search is unrolled because Spark can generate code for it, which it cannot do for array lambdas.
    """
    df = df.withColumn(name, F.lit(0))
    for power in reversed(range(max_length.bit_length())):
        step = 2**power
        df = df.withColumn(
            name,
            F.expr(
                f"{name} + if(get({bounds_col}, {name} + {step - 1}) < {key}, {step}, 0)"
            ),
        )
    return df


class _CutPoints(NamedTuple):
    by_group: DataFrame
    longest: int


def _compute_cut_points(rows: DataFrame, slice_rows: int) -> _CutPoints | None:
    """Return each large group's sorted range boundaries (`_cuts`), about one slice apart, or None if no group is large."""
    sample_df, samples_per_slice = _sample_rows(rows.select(GROUP, KEY), slice_rows)
    cut_points_df = materialize(
        sample_df.withColumn(
            "_place", F.row_number().over(Window.partitionBy(GROUP).orderBy(KEY))
        )
        .filter(F.col("_place") % samples_per_slice == 0)
        .groupBy(GROUP)
        .agg(F.sort_array(F.collect_set(KEY)).alias("_cuts"))
    )
    max_length = cut_points_df.agg(F.max(F.size("_cuts"))).first()[0]
    return None if max_length is None else _CutPoints(cut_points_df, max_length)


def _with_slice_numbers(rows: DataFrame, cut_points: _CutPoints) -> DataFrame:
    """Assign slice numbers in key order: -1 for null keys, even between cut points, and odd at cut points."""
    joined_df = rows.join(F.broadcast(cut_points.by_group), GROUP, "left")
    is_cut = F.col("_cuts").isNotNull()
    num_cuts_below = F.col("_below")
    slice_number = (
        F.when(is_cut & F.col(KEY).isNull(), -1)
        .when(F.get("_cuts", num_cuts_below) == F.col(KEY), 2 * num_cuts_below + 1)
        .otherwise(2 * num_cuts_below)
    )
    indexed_df = with_count_below(joined_df, "_cuts", KEY, cut_points.longest, "_below")
    return indexed_df.withColumns({IS_CUT: is_cut, SLICE: slice_number}).drop(
        "_cuts", "_below"
    )


class RangeSlices:
    """Range-partition the large groups of a DataFrame into contiguous slices of a sort key.

    The `inside` window covers one slice, or the whole group if it was not split. `carry` adds the aggregates
    needed from other slices. Each cut point key gets its own slice, as do null keys.
    These single-key slices can be arbitrarily large, so they are also salted.

    The input is scanned up to four times; call `materialise_if_large` first if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        key: Column,
        slice_rows: int | None = None,
    ):
        self.by = list(by)
        row_count = 0 if is_small(df) else df.count()
        self.slice_rows = max(
            slice_rows or SLICE_ROWS.get(df.sparkSession),
            math.ceil(row_count / MAX_SLICES),
        )

        # A struct join key treats null fields as equal, matching `groupBy` semantics.
        keyed_df = df.withColumns({GROUP: F.struct(*by or [F.lit(0)]), KEY: key})
        cut_points = (
            _compute_cut_points(keyed_df, self.slice_rows)
            if row_count > self.slice_rows
            else None
        )
        self.any_cut = cut_points is not None
        if self.any_cut:
            salt = _salt(df, F.lit(math.ceil(row_count / self.slice_rows)))
            self.rows = _with_slice_numbers(keyed_df, cut_points).withColumn(
                _SALT, F.when(self.has_equal_keys, salt)
            )
            self.inside = Window.partitionBy(*by, SLICE, _SALT)
        else:
            self.rows = keyed_df.withColumns({IS_CUT: F.lit(False), SLICE: F.lit(0)})
            self.inside = Window.partitionBy(*by)

        self.all = Window.partitionBy(GROUP)
        self.across = self.all.orderBy(SLICE)
        self.earlier = self.across.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def has_equal_keys(self) -> Column:
        """Whether the row belongs to a single-key slice."""
        return F.col(SLICE) % 2 != 0

    def carry(self, **slice_aggs: Column) -> DataFrame:
        """Return the rows with per-slice aggregates added. These are null for groups that were not split.

        Each expression aggregates one slice, usually inside a window function over `across`, `earlier` or `all`.
        """
        if not self.any_cut:
            return self.rows.withColumns({name: F.lit(None) for name in slice_aggs})
        agg_cols = [expr.alias(name) for name, expr in slice_aggs.items()]
        slice_stats = materialize(
            self.rows.filter(IS_CUT).groupBy(GROUP, SLICE).agg(*agg_cols)
        )
        return self.rows.join(F.broadcast(slice_stats), [GROUP, SLICE], "left")

    @staticmethod
    def finish(rows: DataFrame, *slice_agg_cols: str) -> DataFrame:
        """Drop the helper columns."""
        return rows.drop(GROUP, KEY, IS_CUT, SLICE, _SALT, *slice_agg_cols)
