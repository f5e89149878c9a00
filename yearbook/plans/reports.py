"""Inputs for report writers: ranking previews, digests and a brief for each requested country."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.measures import growth_class
from yearbook.jobs import job
from yearbook.operators import digest
from yearbook.operators.catalog import Catalog, filter_indicators, label_indicators
from yearbook.operators.growth import compute_series_growth
from yearbook.operators.peers import (
    deduplicate_requests,
    build_peer_comparison,
    build_standings,
)
from yearbook.operators.sizing import materialise_if_large
from yearbook.schema import RANKING_COLUMNS
from yearbook.sources import storage
from yearbook.sources.scratch import materialize, scratch_path
from yearbook.sources.tables import Tables


def preview_panel(panel: DataFrame, catalog: Catalog, n: int = 10) -> DataFrame:
    """Return the first `n` rows of the catalog's sorted ranking, numbered, without ranking the other series."""
    top_series = digest.top_n_series(
        compute_series_growth(filter_indicators(panel, catalog)), n
    )
    return digest.numbered_preview(
        label_indicators(top_series, catalog).select(*RANKING_COLUMNS), n
    )


def _codes_in_class(class_name: str) -> Column:
    return F.sort_array(
        F.collect_set(
            F.when(
                growth_class(F.col("focus_growth")) == class_name,
                F.col("indicator_code"),
            )
        )
    )


def _code_with_min_rank(rank: Column) -> Column:
    return F.min(F.when(rank.isNotNull(), F.struct(rank, "indicator_code")))[
        "indicator_code"
    ]


def build_briefs(requests: DataFrame, ranking: DataFrame) -> DataFrame:
    """Summarise each request's focus country in one row.

    Lists its stagnant, accelerated, best-ranked and worst-ranked indicators, and counts the peer comparisons
    in which it is ahead or behind.
    """
    requests = materialise_if_large(deduplicate_requests(requests))
    summaries = (
        build_peer_comparison(requests, ranking, "left")
        .groupBy("request_id")
        .agg(
            _codes_in_class("stagnant").alias("stagnant"),
            _codes_in_class("accelerated").alias("accelerated"),
            _code_with_min_rank(F.col("focus_rank")).alias("best_indicator"),
            _code_with_min_rank(-F.col("focus_rank")).alias("worst_indicator"),
            F.count_if(F.col("focus_growth") > F.col("peer_growth")).alias("ahead"),
            F.count_if(F.col("focus_growth") < F.col("peer_growth")).alias("behind"),
        )
    )
    briefs = (
        requests.drop("peer_countries")
        .join(summaries, "request_id", "left")
        .fillna(0, ["ahead", "behind"])
    )
    return briefs.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("stagnant", "accelerated")}
    )


def publish_briefs(briefs: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with one JSON record per brief, including null fields, and return the briefs."""
    storage.require_safe_to_overwrite(briefs.sparkSession, path)
    briefs = materialize(briefs)
    briefs.write.mode("overwrite").json(path, ignoreNullFields=False)
    return briefs


@job
def ranking_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the catalog's sorted ranking for manual inspection."""
    tables = Tables(spark, data_dir)
    return preview_panel(tables.panel, tables.catalog)


@job
def report_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first ten rows of the ranking into a single text payload for a report writer."""
    return digest.flatten_preview(ranking_preview(spark, data_dir))


@job
def ranking_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each indicator's ranking in ten lines of text for use in a report or a prompt."""
    return digest.ranking_digest(compute_series_growth(Tables(spark, data_dir).panel))


@job
def report_briefs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a brief for every requested country report, as one JSON record per request."""
    tables = Tables(spark, data_dir)
    briefs = build_briefs(
        tables.requests, build_standings(tables.panel, tables.catalog)
    )
    return publish_briefs(briefs, output_dir or scratch_path(spark, "briefs"))
