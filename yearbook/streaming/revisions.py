"""Streaming jobs for revisions. Each revision is applied exactly once, even with late or duplicate delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.measures import above_bound, below_bound, growth_class
from yearbook.jobs import job
from yearbook.operators.impute import filter_finite_cells
from yearbook.operators.revisions import (
    CELL_STATE_COLUMNS,
    invalid_revisions,
    latest_states,
    compute_revised_growth,
    valid_revisions,
    with_stored_value,
)
from yearbook.operators.skew import skew_join
from yearbook.schema import OBSERVATION_KEY, INDICATOR_KEY, SERIES_KEY
from yearbook.sources.scratch import scratch_path
from yearbook.sources.tables import Tables, with_panel_names
from yearbook.streaming.feed import FeedJob, deduplicate_stream


class _RevisionJob(FeedJob):
    source = "panel_revisions"
    arrival = "received_at"


def _get_latest_states_with_counts(states: DataFrame) -> DataFrame:
    return latest_states(states, also=[F.sum("revisions").alias("revisions")])


class RevisionUpsert(_RevisionJob):
    """Upserts the latest state of each revised cell into `cells` and appends invalid revisions to `quarantine`."""

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.cells = self.table("cells", merge=_get_latest_states_with_counts)
        self.quarantine = self.table("quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(with_panel_names(stream))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_id, invalid_revisions(batch))
        self.cells.append(
            batch_id,
            _get_latest_states_with_counts(
                valid_revisions(batch).withColumn("revisions", F.lit(1))
            ),
        )

    def result(self) -> DataFrame:
        return self.cells.read().select(
            *OBSERVATION_KEY,
            "value",
            "withdrawn",
            "revision_id",
            "issued_at",
            "revisions",
        )


def _get_latest_series_states(states: DataFrame) -> DataFrame:
    latest_state = F.max_by(F.struct(*states.drop(*SERIES_KEY).columns), "batch")
    return (
        states.groupBy(*SERIES_KEY)
        .agg(latest_state.alias("newest"))
        .select(*SERIES_KEY, "newest.*")
    )


class GrowthMonitor(_RevisionJob):
    """Recomputes growth and growth class for the series affected by each micro-batch and writes them to `series`."""

    def __init__(self, spark: SparkSession, store: str, panel: DataFrame):
        super().__init__(spark, store)
        self.panel = self.bucketed_copy("panel", filter_finite_cells(panel), SERIES_KEY)
        self.cells = self.table(
            "cells", merge=latest_states, buckets=self.panel.buckets
        )
        self.series = self.table("series", merge=_get_latest_series_states)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Applying a revision is idempotent, so deduplication is not needed.
        return valid_revisions(with_panel_names(stream)).select(
            *OBSERVATION_KEY, *CELL_STATE_COLUMNS
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.cells.append(batch_id, latest_states(batch))
        affected_buckets = self.panel.buckets.touched_by(batch)
        growth = compute_revised_growth(
            self.panel.read(affected_buckets),
            self.cells.read(affected_buckets),
            batch.select(*SERIES_KEY).distinct(),
        )
        states = growth.select(
            *SERIES_KEY,
            "first_year",
            "last_year",
            F.col("new_percent").alias("growth_percent"),
            growth_class(F.col("new_percent")).alias("growth_class"),
            growth_class(F.col("old_percent")).alias("old_class"),
            F.lit(batch_id).cast("bigint").alias("batch"),
        )
        self.series.append(batch_id, states)

    def result(self) -> DataFrame:
        return self.series.read().drop("batch")


def _merge_activity_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("issue_date", *INDICATOR_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("revisions", "withdrawals", "late_revisions")
        ),
        F.max("last_received_at").alias("last_received_at"),
    )


class RevisionActivity(_RevisionJob):
    """Maintains revision counts per issue date and indicator in `days`. Late-arriving data is never dropped."""

    def __init__(self, spark: SparkSession, store: str, late_after_hours: int = 24):
        super().__init__(spark, store)
        self.late_after_hours = late_after_hours
        self.days = self.table("days", merge=_merge_activity_counts)

    def transform(self, stream: DataFrame) -> DataFrame:
        late_threshold = F.col("issued_at") + F.make_dt_interval(
            hours=F.lit(self.late_after_hours)
        )
        activity_counts = valid_revisions(with_panel_names(stream)).select(
            "revision_id",
            F.col("issued_at").cast("date").alias("issue_date"),
            *INDICATOR_KEY,
            F.lit(1).alias("revisions"),
            F.col("withdrawn").cast("int").alias("withdrawals"),
            (F.col("received_at") > late_threshold).cast("int").alias("late_revisions"),
            F.col("received_at").alias("last_received_at"),
        )
        return deduplicate_stream(activity_counts)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.days.append(batch_id, _merge_activity_counts(batch))

    def result(self) -> DataFrame:
        return self.days.read()


class RevisionAlerts(_RevisionJob):
    """Appends new values to `alerts` if out of range or if their relative change from the panel exceeds `tolerance`."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        panel: DataFrame,
        specs: DataFrame,
        tolerance: float = 0.1,
    ):
        super().__init__(spark, store)
        self.panel = self.bucketed_copy("panel", filter_finite_cells(panel), SERIES_KEY)
        self.ranges = specs.select(*INDICATOR_KEY, "lowest_valid", "highest_valid")
        self.tolerance = tolerance
        self.alerts = self.table("alerts")

    def transform(self, stream: DataFrame) -> DataFrame:
        new_values = valid_revisions(with_panel_names(stream)).filter(
            F.col("value").isNotNull()
        )
        return deduplicate_stream(
            new_values.select("revision_id", *OBSERVATION_KEY, "value")
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        new_value = F.col("value")
        stored_value = F.col("stored_value")
        out_of_range = below_bound(new_value, F.col("lowest_valid")) | above_bound(
            new_value, F.col("highest_valid")
        )
        large_change = F.coalesce(
            F.abs(new_value - stored_value) > self.tolerance * F.abs(stored_value),
            F.lit(False),
        )
        panel = self.panel.read(self.panel.buckets.touched_by(batch))
        revisions_with_flags = skew_join(
            with_stored_value(batch, panel), self.ranges, INDICATOR_KEY, "left"
        ).select(
            "revision_id",
            *OBSERVATION_KEY,
            new_value.alias("new_value"),
            stored_value,
            out_of_range.alias("out_of_range"),
            large_change.alias("large_change"),
        )
        self.alerts.append(
            batch_id, revisions_with_flags.filter("out_of_range OR large_change")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


@job
def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each revised cell from the feed, handling late and duplicate deliveries."""
    store = output_dir or scratch_path(spark, "cells")
    return RevisionUpsert(spark, store).backfill(Tables(spark, data_dir))


@job
def stream_growth_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current growth and growth class of each revised series, along with its pre-revision class."""
    tables = Tables(spark, data_dir)
    store = output_dir or scratch_path(spark, "monitor")
    return GrowthMonitor(spark, store, tables.panel).backfill(tables)


@job
def stream_revision_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count streamed revisions, withdrawals and late arrivals per issue date and indicator."""
    store = output_dir or scratch_path(spark, "activity")
    return RevisionActivity(spark, store).backfill(Tables(spark, data_dir))


@job
def stream_revision_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming revision is out of range or differs from the stored value beyond the tolerance."""
    tables = Tables(spark, data_dir)
    store = output_dir or scratch_path(spark, "alerts")
    return RevisionAlerts(spark, store, tables.panel, tables.specs).backfill(tables)
