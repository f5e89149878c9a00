"""Streaming job that processes requests to compare a country with its peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.jobs import job
from yearbook.operators.peers import build_peer_comparison, build_standings
from yearbook.schema import PERCENT_GROWTH, INDICATOR_KEY, GROWTH_RANK, SERIES_KEY
from yearbook.sources.scratch import materialize, scratch_path
from yearbook.sources.tables import Tables
from yearbook.streaming.feed import FeedJob, deduplicate_stream


class ReportRequestJob(FeedJob):
    """Appends one row to `answers` for each request and indicator in which the focus country is ranked."""

    source = "report_requests"
    arrival = "requested_at"

    def __init__(self, spark: SparkSession, store: str, ranking: DataFrame):
        super().__init__(spark, store)
        self.ranking = materialize(
            ranking.filter(F.col(GROWTH_RANK).isNotNull()).select(
                *SERIES_KEY, PERCENT_GROWTH, GROWTH_RANK
            )
        )
        self.answers = self.table("answers")

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.drop("requested_at"))

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        comparisons = build_peer_comparison(batch_df, self.ranking, "left")
        ranked_peer = F.when(
            F.col("peer_rank").isNotNull(), F.struct("peer_rank", "peer_country")
        )
        answers = comparisons.groupBy(
            "request_id", "focus_country", *INDICATOR_KEY
        ).agg(
            F.max("focus_growth").alias("growth_percent"),
            F.max("focus_rank").alias("growth_rank"),
            F.count("peer_rank").alias("peers_ranked"),
            F.count_if(F.col("peer_rank") < F.col("focus_rank")).alias("peers_ahead"),
            F.min(ranked_peer)["peer_country"].alias("leading_peer"),
        )
        self.answers.append(batch_id, answers)

    def result(self) -> DataFrame:
        return self.answers.read()


@job
def stream_report_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process peer comparison requests as they arrive, using the ranking of the stored panel."""
    tables = Tables(spark, data_dir)
    ranking = build_standings(tables.panel, tables.catalog)
    store = output_dir or scratch_path(spark, "answers")
    return ReportRequestJob(spark, store, ranking).backfill(tables)
