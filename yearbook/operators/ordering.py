"""Exact ranks, running aggregates and lag/lead values over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import KEY, RangeSlices


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    score: Column,
    output_col: str,
    count: str | None = None,
) -> DataFrame:
    """Rank rows within each group by descending score. Ties rank as 1, 1, 3 and null scores get a null rank.

    If `count` is given, also add a column of that name with the number of ranked rows in the group.
    """
    slices = RangeSlices(materialise_if_large(df), by, -score)
    sliced_df = slices.carry(
        _ahead=F.sum(F.count(KEY)).over(slices.earlier),
        _ranked=F.sum(F.count(KEY)).over(slices.all),
    )
    rank = F.coalesce("_ahead", F.lit(0)) + F.rank().over(
        slices.inside.orderBy(F.asc_nulls_last(KEY))
    )
    new_cols = {output_col: F.when(F.col(KEY).isNotNull(), rank).cast("bigint")}
    if count:
        new_cols[count] = F.coalesce("_ranked", F.count(KEY).over(slices.inside))
    return slices.finish(sliced_df.withColumns(new_cols), "_ahead", "_ranked")


def with_cume_dist(
    df: DataFrame, by: Sequence[str], score: Column, output_col: str
) -> DataFrame:
    """Add the cumulative distribution: the fraction of the group's scores less than or equal to the current row's."""
    ranked_df = with_rank(df, by, score, "_rank", count="_count")
    cume_dist = (F.col("_count") - F.col("_rank") + 1) / F.col("_count")
    return ranked_df.withColumn(output_col, cume_dist).drop("_rank", "_count")


def with_running_sums(
    df: DataFrame, by: Sequence[str], sort_key: Column, **value_exprs: Column
) -> DataFrame:
    """Add a per-group running sum of each non-null expression, ordered by `sort_key` and including tied rows."""
    slices = RangeSlices(materialise_if_large(df), by, sort_key)
    slice_aggs, new_cols = {}, {}
    for name, expr in value_exprs.items():
        slice_aggs[f"_earlier_{name}"] = F.sum(F.sum(expr)).over(slices.earlier)
        slice_aggs[f"_equal_{name}"] = F.when(slices.has_equal_keys, F.sum(expr))
        sum_within_slice = F.coalesce(
            f"_equal_{name}", F.sum(expr).over(slices.inside.orderBy(KEY))
        )
        new_cols[name] = F.coalesce(f"_earlier_{name}", F.lit(0)) + sum_within_slice
    return slices.finish(slices.carry(**slice_aggs).withColumns(new_cols), *slice_aggs)


def with_running_min(
    df: DataFrame, by: Sequence[str], sort_key: Column, value: Column, output_col: str
) -> DataFrame:
    """Add a per-group running minimum of `value`, ordered by `sort_key` and including tied rows."""
    slices = RangeSlices(materialise_if_large(df), by, sort_key)
    sliced_df = slices.carry(
        _earlier=F.min(F.min(value)).over(slices.earlier),
        _equal=F.when(slices.has_equal_keys, F.min(value)),
    )
    running_min = F.least(
        F.min(value).over(slices.inside.orderBy(KEY)), "_earlier", "_equal"
    )
    return slices.finish(
        sliced_df.withColumn(output_col, running_min), "_earlier", "_equal"
    )


def with_sequence(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Number the rows of each group by `order_cols`, which must be unique within the group.

    Adds a 1-based `position`, and the lag and lead of `value_cols` as the structs `previous` and `next`.
    """
    slices = RangeSlices(materialise_if_large(df), by, F.struct(*order_cols))
    value_struct = F.struct(*value_cols)
    sliced_df = slices.carry(
        _earlier=F.sum(F.count("*")).over(slices.earlier),
        _previous=F.lag(F.max_by(value_struct, KEY)).over(slices.across),
        _next=F.lead(F.min_by(value_struct, KEY)).over(slices.across),
    )
    window = slices.inside.orderBy(*order_cols)
    new_cols = {
        "position": (
            F.coalesce("_earlier", F.lit(0)) + F.row_number().over(window)
        ).cast("bigint"),
        "previous": F.coalesce(F.lag(value_struct).over(window), "_previous"),
        "next": F.coalesce(F.lead(value_struct).over(window), "_next"),
    }
    return slices.finish(
        sliced_df.withColumns(new_cols), "_earlier", "_previous", "_next"
    )
