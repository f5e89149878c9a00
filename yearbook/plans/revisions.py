"""Batch jobs on the revision feed: merges, version history and point-in-time rankings."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.functions.measures import first_to_last_growth
from yearbook.jobs import job
from yearbook.operators.catalog import Catalog, filter_indicators
from yearbook.operators.growth import (
    rank_growth,
    compute_series_growth,
    prune_interior_cells,
)
from yearbook.operators.impute import nullify_non_finite, filter_finite_cells
from yearbook.operators.ordering import with_rank, with_sequence
from yearbook.operators.revisions import (
    CELL_STATE_COLUMNS,
    to_initial_states,
    invalid_revisions,
    latest_states,
    compute_revised_growth,
    valid_revisions,
    with_stored_value,
)
from yearbook.operators.sizing import broadcast_if_small, materialise_if_large
from yearbook.schema import (
    OBSERVATION_KEY,
    PERCENT_GROWTH,
    INDICATOR_KEY,
    GROWTH_RANK,
    SERIES_KEY,
)
from yearbook.sources.batch_table import BatchTable
from yearbook.sources.scratch import materialize, scratch_path, write_table
from yearbook.sources.tables import Tables


class RevisedPanel:
    """A merge-on-read copy of a panel that stores revision `changes` separately from the `original` cells.

    A merge writes only the cells that its batch changes, so its cost does not grow with the panel.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.original = BatchTable(spark, f"{store}/original")
        self.changes = BatchTable(spark, f"{store}/changes", merge=latest_states)
        self.quarantine = BatchTable(
            spark, f"{store}/quarantine", merge=lambda df: df.distinct()
        )

    def start_from(self, panel: DataFrame) -> None:
        """Write the initial snapshot, unless an earlier run already did."""
        self.original.replace(
            0, nullify_non_finite(panel).select(*OBSERVATION_KEY, "value")
        )

    def merge(self, feed: DataFrame) -> None:
        """Apply a batch of revisions atomically. Batches may arrive out of order or be replayed."""
        self.quarantine.append(self.quarantine.next_number(), invalid_revisions(feed))
        self.changes.append(
            self.changes.next_number(), latest_states(valid_revisions(feed))
        )

    def read(self) -> DataFrame:
        """Return one row per cell, with the `revision_id` that set it (null if the cell is unrevised)."""
        cells = self.original.read().withColumn(
            "revision_id", F.lit(None).cast("bigint")
        )
        if not self.changes.exists():
            return cells
        changes = self.changes.read()
        unchanged = cells.join(
            broadcast_if_small(changes), OBSERVATION_KEY, "left_anti"
        )
        return unchanged.unionByName(
            changes.filter(~F.col("withdrawn")).select(*cells.columns)
        )


def split_by_arrival_time(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split a feed into batches covering equal intervals of `received_at`."""
    arrival_seconds = F.timestamp_diff(
        "SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), "received_at"
    )
    earliest, latest = feed.agg(F.min(arrival_seconds), F.max(arrival_seconds)).first()
    if earliest is None:
        return []
    interval = (latest - earliest) // batches + 1
    return [
        feed.filter(arrival_seconds.between(start, start + interval - 1))
        for start in range(earliest, latest + 1, interval)
    ]


class StoredRanking:
    """A persisted growth ranking of a panel's catalog indicators, updated incrementally from revisions."""

    def __init__(self, store: str, panel: DataFrame, catalog: Catalog):
        self.versions = BatchTable(panel.sparkSession, store)
        self.panel = filter_indicators(panel, catalog)
        self.catalog = catalog

    def unrevised(self) -> DataFrame:
        """Return the ranking before any revisions, persisting it on first use."""
        if not self.versions.exists():
            self.versions.replace(
                0,
                rank_growth(
                    compute_series_growth(self.panel).select(
                        *SERIES_KEY, PERCENT_GROWTH
                    )
                ),
            )
        return self.versions.read_snapshot(0)

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Update the ranking with all revisions to date and return it.

        Growth is recomputed for the revised series only. If none of them changed, nothing is written.
        """
        stored = self.versions.read() if self.versions.exists() else self.unrevised()
        states = materialise_if_large(
            latest_states(filter_indicators(valid_revisions(feed), self.catalog))
        )
        revised = compute_revised_growth(
            self.panel, states, states.select(*SERIES_KEY).distinct()
        )

        has_values = F.col("last_year").isNotNull()
        joined = revised.join(
            stored.withColumn("is_stored", F.lit(True)), SERIES_KEY, "left"
        )
        is_current = F.col("new_percent").eqNullSafe(F.col(PERCENT_GROWTH)) & (
            has_values == F.col("is_stored").isNotNull()
        )
        changed = materialize(joined.filter(~is_current).select(*revised.columns))
        if changed.isEmpty():
            return stored
        unchanged = stored.join(
            broadcast_if_small(changed), SERIES_KEY, "left_anti"
        ).select(*SERIES_KEY, PERCENT_GROWTH)
        growth = unchanged.union(
            changed.filter(has_values).select(*SERIES_KEY, "new_percent")
        )
        self.versions.replace(self.versions.next_number(), rank_growth(growth))
        return self.versions.read()


def compute_rank_changes(old_ranking: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """Return each series' growth and rank in both rankings, with the number of places gained."""

    def select_with_prefix(ranking: DataFrame, prefix: str) -> DataFrame:
        return ranking.select(
            *SERIES_KEY,
            F.col(PERCENT_GROWTH).alias(f"{prefix}_percent"),
            F.col(GROWTH_RANK).alias(f"{prefix}_rank"),
        )

    joined = select_with_prefix(old_ranking, "old").join(
        select_with_prefix(new_ranking, "new"), SERIES_KEY, "full"
    )
    return joined.withColumn("places_gained", F.col("old_rank") - F.col("new_rank"))


def build_version_history(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one cell version per valid revision, with its previous value and validity period."""
    order_by = ["issued_at", "revision_id"]
    revisions = (
        valid_revisions(feed)
        .select(*OBSERVATION_KEY, *order_by, "change_kind", "value")
        .distinct()
    )
    versions = with_sequence(
        with_stored_value(revisions, panel),
        OBSERVATION_KEY,
        order_by,
        ["value", "issued_at"],
    )
    return versions.select(
        "revision_id",
        *OBSERVATION_KEY,
        F.col("position").alias("version"),
        "change_kind",
        "value",
        F.nvl2("previous", "previous.value", "stored_value").alias("previous_value"),
        F.col("issued_at").alias("valid_from"),
        F.col("next.issued_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def measure_revisions(panel: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarise, per indicator, how each cell's latest revision differs from its panel value.

    The means cover only cells with both an original and a revised value. `relative_revision` is the mean absolute
    revision divided by the mean absolute original value of those cells.
    """
    new, old = F.col("value"), F.col("stored_value")
    cells = with_stored_value(latest_states(valid_revisions(feed)), panel)
    return cells.groupBy(*INDICATOR_KEY).agg(
        F.count("*").alias("revised_cells"),
        F.count_if(old.isNull() & new.isNotNull()).alias("values_added"),
        F.count_if(old.isNotNull() & new.isNull()).alias("values_removed"),
        F.count_if(new > old).alias("values_raised"),
        F.count_if(new < old).alias("values_lowered"),
        F.avg(new - old).alias("mean_revision"),
        F.avg(F.abs(new - old)).alias("mean_absolute_revision"),
        F.try_divide(
            F.sum(F.abs(new - old)), F.sum(F.when(new.isNotNull(), F.abs(old)))
        ).alias("relative_revision"),
    )


def rank_vintages(
    panel: DataFrame,
    feed: DataFrame,
    catalog: Catalog,
    quarters: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Compute the ranking as of the end of each quarter, using the revisions received by then.

    `quarters` lists quarter start dates and defaults to every quarter in which a valid revision arrived.
    All quarters are computed in one pass by carrying each cell's state forward until the next quarter that changes it.
    """
    revisions = valid_revisions(feed).withColumn(
        "since", F.trunc(F.col("received_at").cast("date"), "quarter")
    )
    if quarters is None:
        quarters = [row.since for row in revisions.select("since").distinct().collect()]

    quarterly_states = latest_states(
        filter_indicators(revisions, catalog), by=[*OBSERVATION_KEY, "since"]
    )
    initial_states = to_initial_states(
        filter_finite_cells(filter_indicators(panel, catalog))
    )
    cell_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("since")
    states = (
        quarterly_states.unionByName(initial_states, allowMissingColumns=True)
        .repartition(*SERIES_KEY)
        .select(
            *OBSERVATION_KEY,
            F.max(F.struct(*CELL_STATE_COLUMNS))
            .over(cell_window)["value"]
            .alias("value"),
            "since",
            F.lead("since").over(cell_window).alias("until"),
        )
    )
    cells = (
        prune_interior_cells(
            states.filter(F.col("value").isNotNull()),
            F.expr("since IS NULL AND until IS NULL"),
        )
        .withColumn(
            "quarter_start", F.explode(F.lit(sorted(set(quarters))).cast("array<date>"))
        )
        .filter(
            "(since IS NULL OR since <= quarter_start) AND (until IS NULL OR quarter_start < until)"
        )
    )
    growth = cells.groupBy("quarter_start", *SERIES_KEY).agg(
        F.max("year").alias("last_year"),
        first_to_last_growth("value").alias("growth_percent"),
    )
    return with_rank(
        growth,
        ["quarter_start", *INDICATOR_KEY],
        F.col("growth_percent"),
        "growth_rank",
    )


def publish_vintages(vintages: DataFrame, path: str) -> DataFrame:
    """Write one snapshot per quarter under `path`, overwriting only those quarters' partitions."""
    vintages = materialize(vintages)
    writer = vintages.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("quarter_start").parquet(path)
    return vintages


@job
def revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the revision feed into a copy of the panel, batch by batch in order of arrival."""
    tables = Tables(spark, data_dir)
    revised_panel = RevisedPanel(spark, output_dir or scratch_path(spark, "revised"))
    revised_panel.start_from(tables.panel)
    for batch in split_by_arrival_time(tables.revisions, batches):
        revised_panel.merge(batch)
    return revised_panel.read()


@job
def ranking_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored ranking from the revision feed and report the rank changes."""
    tables = Tables(spark, data_dir)
    ranking = StoredRanking(
        output_dir or scratch_path(spark, "ranking"), tables.panel, tables.catalog
    )
    return compute_rank_changes(ranking.unrevised(), ranking.refresh(tables.revisions))


@job
def cell_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each revised cell, with its validity period."""
    tables = Tables(spark, data_dir)
    history = build_version_history(tables.panel, tables.revisions)
    return write_table(history, output_dir or scratch_path(spark, "history"))


@job
def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and direction of revisions per indicator, to gauge the reliability of published values."""
    tables = Tables(spark, data_dir)
    return measure_revisions(tables.panel, tables.revisions)


@job
def ranking_by_vintage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Backfill the ranking as it would have been published at the end of each quarter."""
    tables = Tables(spark, data_dir)
    vintages = rank_vintages(tables.panel, tables.revisions, tables.catalog, quarters)
    return publish_vintages(vintages, output_dir or scratch_path(spark, "vintages"))
