"""Validate revisions, resolve the latest state of each panel cell, and compute the effect on growth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.measures import finite_or_null, first_to_last_growth
from yearbook.operators.clean import null_key_reason
from yearbook.operators.impute import filter_finite_cells
from yearbook.operators.sizing import broadcast_if_small, materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import OBSERVATION_KEY, SERIES_KEY

# Cell state taken from the latest revision. The first two fields determine precedence.
CELL_STATE_COLUMNS = ["issued_at", "revision_id", "withdrawn", "value"]


def _rejection_reason() -> Column:
    is_known_kind = F.coalesce(
        F.col("change_kind").isin("set", "withdraw"), F.lit(False)
    )
    return null_key_reason().when(~is_known_kind, "unknown_kind")


def invalid_revisions(feed: DataFrame) -> DataFrame:
    """Return rows with a null key or an unknown `change_kind`, along with the rejection `reason`."""
    return feed.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def valid_revisions(feed: DataFrame) -> DataFrame:
    """Return valid rows, including duplicates. `value` is null if withdrawn, missing or non-finite."""
    is_withdrawn = F.col("change_kind") == "withdraw"
    value = F.when(~is_withdrawn, finite_or_null(F.col("value")))
    return feed.filter(_rejection_reason().isNull()).withColumns(
        {"withdrawn": is_withdrawn, "value": value}
    )


def to_initial_states(panel: DataFrame) -> DataFrame:
    """Convert panel cells to initial states that any revision supersedes."""
    return panel.select(
        *OBSERVATION_KEY,
        F.lit(None).cast("timestamp_ntz").alias("issued_at"),
        F.lit(None).cast("bigint").alias("revision_id"),
        F.lit(False).alias("withdrawn"),
        finite_or_null(F.col("value")).alias("value"),
    )


def latest_states(
    revisions: DataFrame,
    by: Sequence[str] = OBSERVATION_KEY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest state of each cell by `issued_at`, breaking ties by highest `revision_id`.

    Withdrawals are kept as tombstones so that an older revision cannot restore the cell. As a max aggregation,
    this is unaffected by batching, ordering and duplicates, and can be reapplied to its own output.
    """
    latest_df = revisions.groupBy(*by).agg(
        F.max(F.struct(*CELL_STATE_COLUMNS)).alias("_winner"), *also
    )
    return latest_df.select("*", "_winner.*").drop("_winner")


def with_stored_value(revisions: DataFrame, panel: DataFrame) -> DataFrame:
    """Add `stored_value`, the panel's finite value for each revision's cell.

    The panel is first semi-joined to the revised keys, which avoids shuffling it when the batch is small.
    """
    revisions = materialise_if_large(revisions)
    revised_keys = broadcast_if_small(revisions.select(*OBSERVATION_KEY).distinct())
    stored_df = (
        filter_finite_cells(panel)
        .join(revised_keys, OBSERVATION_KEY, "left_semi")
        .withColumnRenamed("value", "stored_value")
    )
    return skew_join(
        revisions, materialise_if_large(stored_df), OBSERVATION_KEY, "left"
    )


def compute_revised_growth(
    panel: DataFrame, states: DataFrame, series_keys: DataFrame
) -> DataFrame:
    """Compute growth for the series in `series_keys`, before and after applying `states`.

    `first_year` and `last_year` describe the revised series, and are null if no finite value remains.
    """
    series_keys = broadcast_if_small(series_keys)
    stored_df = (
        filter_finite_cells(panel)
        .withColumnRenamed("value", "old")
        .join(series_keys, SERIES_KEY, "left_semi")
    )
    cells = stored_df.join(
        states.join(series_keys, SERIES_KEY, "left_semi"), OBSERVATION_KEY, "full"
    )
    cells = cells.withColumn("new", F.nvl2("revision_id", "value", "old"))
    year_with_value = F.when(F.col("new").isNotNull(), F.col("year"))
    return cells.groupBy(*SERIES_KEY).agg(
        F.min(year_with_value).alias("first_year"),
        F.max(year_with_value).alias("last_year"),
        first_to_last_growth("old").alias("old_percent"),
        first_to_last_growth("new").alias("new_percent"),
    )
