"""Streaming jobs that ingest and rank raw observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.measures import finite_or_null
from yearbook.jobs import job
from yearbook.operators.catalog import Catalog, filter_indicators
from yearbook.operators.clean import null_key_reason, parse_extract, typed_observations
from yearbook.operators.growth import rank_observations
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import OBSERVATION_KEY, INDICATOR_KEY, INDICATOR_YEAR_KEY
from yearbook.sources.batch_table import BucketSpec
from yearbook.sources.scratch import scratch_path
from yearbook.sources.tables import Tables, as_extract
from yearbook.streaming.feed import FeedJob

# Use far more buckets than a catalog has indicators to keep hash collisions rare.
_INDICATOR_BUCKETS = BucketSpec(INDICATOR_KEY, 4096)


def _merge_totals(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*INDICATOR_YEAR_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("accepted", "rejected", "missing_values")
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


class ExtractIngest(FeedJob):
    """Appends parsed rows to `accepted` and raw rows with a null key to `quarantine`, and updates running `totals`."""

    source = "indicator_long"
    arrival = "row_id"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.accepted = self.table("accepted")
        self.quarantine = self.table("quarantine")
        self.totals = self.table("totals", merge=_merge_totals)

    def transform(self, stream: DataFrame) -> DataFrame:
        parsed = parse_extract(
            as_extract(stream.withColumn("raw", F.struct("*")))
        ).withColumn("reason", null_key_reason())
        return parsed.withColumn(
            "raw", F.when(F.col("reason").isNotNull(), F.col("raw"))
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.accepted.append(
            batch_id, batch_df.filter("reason IS NULL").drop("raw", "reason")
        )
        self.quarantine.append(
            batch_id, batch_df.filter("reason IS NOT NULL").select("raw.*", "reason")
        )

        is_accepted = F.col("reason").isNull()
        valid_value = F.when(is_accepted, finite_or_null(F.col("value")))
        batch_totals = batch_df.groupBy(*INDICATOR_YEAR_KEY).agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count("reason").alias("rejected"),
            F.count_if(is_accepted & F.col("value").isNull()).alias("missing_values"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
        )
        self.totals.append(batch_id, batch_totals)

    def result(self) -> DataFrame:
        return self.totals.read()


def _get_latest_rankings(rankings: DataFrame) -> DataFrame:
    latest_batches = materialise_if_large(
        rankings.groupBy(*INDICATOR_KEY).agg(F.max("batch").alias("batch"))
    )
    return skew_join(rankings, latest_batches, latest_batches.columns).select(
        *rankings.columns
    )


class ExtractRanking(FeedJob):
    """Incrementally updates `ranking` to match the main job's result over all `observations` received.

    A new value can change a yearly median and therefore any rank within its indicator, but no other indicator's.
    Observations are bucketed by indicator so that each micro-batch reads, reranks and writes only the affected ones.
    """

    source = "indicator_long"
    arrival = "row_id"

    def __init__(self, spark: SparkSession, store: str, catalog: Catalog):
        super().__init__(spark, store)
        self.catalog = catalog
        self.observations = self.table("observations", buckets=_INDICATOR_BUCKETS)
        self.ranking = self.table("ranking", merge=_get_latest_rankings)

    def transform(self, stream: DataFrame) -> DataFrame:
        return typed_observations(as_extract(stream)).select(
            "row_id", *OBSERVATION_KEY, "value"
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        filtered = filter_indicators(batch_df, self.catalog)
        self.observations.append(batch_id, filtered)
        ranking = rank_observations(
            self.observations.read(_INDICATOR_BUCKETS.touched_by(filtered)),
            self.catalog,
            "row_id",
        )
        self.ranking.append(
            batch_id, ranking.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )

    def result(self) -> DataFrame:
        return self.ranking.read().drop("batch")


@job
def stream_extract_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate and store raw observations as they arrive, and maintain running totals."""
    store = output_dir or scratch_path(spark, "ingest")
    return ExtractIngest(spark, store).backfill(Tables(spark, data_dir))


@job
def stream_extract_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the main job's ranking as raw observations arrive."""
    tables = Tables(spark, data_dir)
    store = output_dir or scratch_path(spark, "ranking")
    return ExtractRanking(spark, store, tables.catalog).backfill(tables)
