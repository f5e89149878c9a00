"""Compute each series' growth from its first to its last year and rank countries by it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.measures import growth_class, nan_to_null, percent_change
from yearbook.operators.catalog import (
    DEFAULT_CATALOG,
    Catalog,
    filter_indicators,
    label_indicators,
)
from yearbook.operators.impute import (
    drop_unfilled,
    impute_observations,
    filter_finite_cells,
)
from yearbook.operators.ordering import with_rank
from yearbook.operators.sizing import with_bounded_splits, is_small, sort_for_write
from yearbook.schema import (
    OBSERVATION_KEY,
    ABSOLUTE_GROWTH,
    FIRST_VALUE,
    FIRST_YEAR,
    PERCENT_GROWTH,
    INDICATOR_KEY,
    LAST_VALUE,
    LAST_YEAR,
    GROWTH_RANK,
    RANKING_COLUMNS,
    SERIES_KEY,
)


def flag_endpoints(
    df: DataFrame, series: Sequence[str] = SERIES_KEY, period: str = "year"
) -> DataFrame:
    """Add each series' first and last year to its rows, and flag the rows for those years."""
    series_window = Window.partitionBy(*series)
    with_bounds = df.withColumns(
        {
            "first_year": F.min(period).over(series_window),
            "last_year": F.max(period).over(series_window),
        }
    )
    year = F.col(period)
    return with_bounds.withColumns(
        {"is_first": year == F.col("first_year"), "is_last": year == F.col("last_year")}
    )


def prune_interior_cells(cells: DataFrame, has_guaranteed_value: Column) -> DataFrame:
    """Keep only candidate endpoints: each series' first and last cell with a guaranteed value, and all cells without one."""
    year = F.when(has_guaranteed_value, F.col("year"))
    series_window = Window.partitionBy(*SERIES_KEY)
    is_candidate = year.isNull() | year.isin(
        F.min(year).over(series_window), F.max(year).over(series_window)
    )
    return (
        cells.withColumn("_matters", is_candidate).filter("_matters").drop("_matters")
    )


def series_endpoints(
    df: DataFrame,
    series: Sequence[str] = SERIES_KEY,
    period: str = "year",
    value: str = "value",
    order_by: str | None = None,
) -> DataFrame:
    """Return one row per series with its first and last year and their values, using a single aggregation.

    Duplicate years resolve to the row with the lowest `order_by` value.
    """
    first_key = F.col(period)
    last_key = F.bitwise_not(period)
    if order_by:
        first_key = F.struct(first_key, order_by)
        last_key = F.struct(last_key, order_by)
    return df.groupBy(*series).agg(
        F.min(period).alias(FIRST_YEAR),
        F.max(period).alias(LAST_YEAR),
        F.min_by(value, first_key).alias(FIRST_VALUE),
        F.min_by(value, last_key).alias(LAST_VALUE),
    )


def with_absolute_growth(
    df: DataFrame, first: str = FIRST_VALUE, last: str = LAST_VALUE
) -> DataFrame:
    """Add absolute growth, computed as the last value minus the first."""
    return df.withColumn(ABSOLUTE_GROWTH, nan_to_null(F.col(last) - F.col(first)))


def growth_percent(
    df: DataFrame, first: str = FIRST_VALUE, last: str = LAST_VALUE
) -> DataFrame:
    """Add the percent change from the first value to the last, or null if the first is zero."""
    return df.withColumn(PERCENT_GROWTH, percent_change(F.col(first), F.col(last)))


def compute_series_growth(panel: DataFrame) -> DataFrame:
    """Compute endpoints and growth for each series in a stored panel, using only finite values."""
    return growth_percent(
        with_absolute_growth(series_endpoints(filter_finite_cells(panel)))
    )


def rank_growth(
    df: DataFrame, by: Sequence[str] = INDICATOR_KEY, metric: str = PERCENT_GROWTH
) -> DataFrame:
    """Rank by unrounded growth, descending. Ties share a rank (1, 1, 3), and null growth has a null rank."""
    return with_rank(df, by, F.col(metric), GROWTH_RANK)


def classify_growth(
    ranking: DataFrame, flat_threshold: float = 1.0, fast_threshold: float = 5.0
) -> DataFrame:
    """Add `growth_class`: undefined, declining, stagnant, moderate or accelerated."""
    return ranking.withColumn(
        "growth_class",
        growth_class(F.col(PERCENT_GROWTH), flat_threshold, fast_threshold),
    )


def sort_panel(df: DataFrame) -> DataFrame:
    """Sort by indicator, country and year. A large panel's size is measured first to bound the data per task."""
    sort_cols = ["indicator_code", "country_name", "year"]
    return df.orderBy(*sort_cols) if is_small(df) else sort_for_write(df, *sort_cols)


def _ranking_order() -> list[Column]:
    return [
        F.asc("indicator_code"),
        F.asc_nulls_last(GROWTH_RANK),
        F.asc("country_name"),
    ]


def sort_ranking(ranking: DataFrame) -> DataFrame:
    """Sort by indicator, rank with nulls last, and country."""
    return ranking.orderBy(*_ranking_order())


def preview_ranking(ranking: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` rows of the sorted ranking. The limit is global, not per indicator."""
    return sort_ranking(ranking).limit(n)


def rank_endpoints(
    endpoints: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Build an unsorted ranking with the published schema from series endpoints."""
    ranked = rank_growth(growth_percent(with_absolute_growth(endpoints)))
    return label_indicators(ranked, catalog).select(*RANKING_COLUMNS)


def growth_ranking(df: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Build the sorted ranking for a panel with no missing values. The catalog only supplies labels."""
    return sort_ranking(rank_endpoints(series_endpoints(df), catalog))


def rank_observations(
    observations: DataFrame, catalog: Catalog, order_by: str
) -> DataFrame:
    """Build an unsorted ranking of the catalog's indicators from typed observations with nulls and duplicates.

    This is equivalent to cleaning, filtering and ranking in sequence, but cheaper. Both medians are computed
    within an indicator, so other indicators are filtered out first. Only the endpoint years affect growth,
    so only those are deduplicated.
    """
    filtered = filter_indicators(
        observations.select(*OBSERVATION_KEY, "value", order_by), catalog
    )
    # Bound the split size, because deduplication makes each task sort all of its input rows.
    imputed = with_bounded_splits(drop_unfilled(impute_observations(filtered)))
    return rank_endpoints(series_endpoints(imputed, order_by=order_by), catalog)
