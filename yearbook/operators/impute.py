"""Two-stage median imputation: first by series, then across countries by indicator and year.

For large inputs, medians are aggregated and joined only to rows with missing values, so other rows avoid the join shuffle.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.measures import finite_or_null, is_finite, median_of_sorted
from yearbook.operators.quantiles import medians, with_window_median
from yearbook.operators.sizing import (
    is_small,
    materialise_if_large,
    materialise_splittable,
)
from yearbook.operators.skew import skew_join
from yearbook.schema import OBSERVATION_KEY, INDICATOR_YEAR_KEY, SERIES_KEY

# Provenance of each value. Imputation steps update this column once `track_origin` has added it.
ORIGIN = "_origin"
OBSERVED = "observed"
SERIES_MEDIAN = "series_median"
YEAR_MEDIAN = "year_median"
UNFILLED = "unfilled"


def filter_finite_cells(panel: DataFrame) -> DataFrame:
    """Return the observation key and value of each row with a finite value."""
    return panel.filter(is_finite(F.col("value"))).select(*OBSERVATION_KEY, "value")


def nullify_non_finite(panel: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return panel.withColumn("value", finite_or_null(F.col("value")))


def track_origin(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the origin column, marking each row as observed or unfilled."""
    return df.withColumn(
        ORIGIN, F.when(F.col(value_col).isNull(), UNFILLED).otherwise(OBSERVED)
    )


def fill_from(
    df: DataFrame, estimate_col: str, origin: str, value_col: str = "value"
) -> DataFrame:
    """Fill null values from `estimate_col`, then drop that column."""
    updates = {value_col: F.coalesce(value_col, estimate_col)}
    if ORIGIN in df.columns:
        is_imputed = F.col(value_col).isNull() & F.col(estimate_col).isNotNull()
        updates[ORIGIN] = F.when(is_imputed, origin).otherwise(F.col(ORIGIN))
    return df.withColumns(updates).drop(estimate_col)


def fill_with_group_median(
    missing: DataFrame,
    reference: DataFrame,
    by: Sequence[str],
    origin: str,
    value_col: str = "value",
) -> DataFrame:
    """Fill null values in `missing` with the exact group median computed from `reference`."""
    group_medians = materialise_if_large(medians(reference, by, value_col, "_median"))
    return fill_from(
        skew_join(missing, group_medians, by, "left"), "_median", origin, value_col
    )


def impute_medians(
    df: DataFrame, keys_by_origin: Mapping[str, Sequence[str]], value_col: str = "value"
) -> DataFrame:
    """Impute nulls with exact group medians, applying each grouping key in order under its origin label.

    Each median includes values imputed by earlier steps. A step skips rows with a null in its grouping key.
    """
    df = materialise_splittable(df)
    if is_small(df):
        for origin, by in keys_by_origin.items():
            has_key = reduce(operator.and_, (F.col(name).isNotNull() for name in by))
            df = with_window_median(df, by, value_col, "_median").withColumn(
                "_median", F.when(has_key, F.col("_median"))
            )
            df = fill_from(df, "_median", origin, value_col)
        return df

    non_null = drop_unfilled(df, value_col)
    missing = df.filter(F.col(value_col).isNull())
    for origin, by in keys_by_origin.items():
        missing = materialise_splittable(
            fill_with_group_median(missing, non_null, by, origin, value_col)
        )
        non_null = non_null.unionByName(drop_unfilled(missing, value_col))
        missing = missing.filter(F.col(value_col).isNull())
    return non_null.unionByName(missing)


def impute_series_median(
    df: DataFrame, value_col: str = "value", series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Impute nulls with the exact median of their series, including later years and duplicate rows."""
    return impute_medians(df, {SERIES_MEDIAN: series_key}, value_col)


def impute_period_median(
    df: DataFrame, value_col: str = "value", by: Sequence[str] = INDICATOR_YEAR_KEY
) -> DataFrame:
    """Impute nulls with the exact median of their indicator and year."""
    return impute_medians(df, {YEAR_MEDIAN: by}, value_col)


def impute_observations(observations: DataFrame) -> DataFrame:
    """Apply both imputation stages to raw observations, whose series may be of any length."""
    return impute_medians(
        observations, {SERIES_MEDIAN: SERIES_KEY, YEAR_MEDIAN: INDICATOR_YEAR_KEY}
    )


def impute_gaps_by_series(panel: DataFrame) -> DataFrame:
    """Return a panel's missing cells after series-median imputation, with their origin.

    Panel series are short, so each is shuffled as a single row holding its values and its missing years.
    """
    value = F.col("value")
    series = (
        nullify_non_finite(panel)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(value)).alias("values"),
            F.collect_list(F.when(value.isNull(), F.col("year"))).alias("gap_years"),
        )
    )
    series = series.select(
        *SERIES_KEY, "gap_years", median_of_sorted(F.col("values")).alias("value")
    )
    origin = F.when(value.isNull(), UNFILLED).otherwise(SERIES_MEDIAN)
    return series.select(
        *SERIES_KEY, F.explode("gap_years").alias("year"), value, origin.alias(ORIGIN)
    )


def union_observed_cells(missing: DataFrame, panel: DataFrame) -> DataFrame:
    """Union a panel's missing cells, imputed or not, with its observed cells."""
    return (
        filter_finite_cells(panel)
        .withColumn(ORIGIN, F.lit(OBSERVED))
        .unionByName(missing)
    )


def impute_panel(panel: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Apply both imputation stages to a panel and record the origin of each value.

    If `years` is given, only those years are returned. Series medians are still computed over all years.
    """
    year_filter = F.lit(True) if years is None else F.col("year").isin(*years)
    if is_small(panel):
        return impute_observations(
            track_origin(nullify_non_finite(panel).select(*OBSERVATION_KEY, "value"))
        ).filter(year_filter)
    missing = materialise_if_large(impute_gaps_by_series(panel).filter(year_filter))
    panel = panel.filter(year_filter)
    imputed = fill_with_group_median(
        missing, union_observed_cells(missing, panel), INDICATOR_YEAR_KEY, YEAR_MEDIAN
    )
    return union_observed_cells(imputed, panel)


def drop_unfilled(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop rows whose value is still null after imputation."""
    return df.filter(F.col(value_col).isNotNull())
