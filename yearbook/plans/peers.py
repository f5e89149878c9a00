"""Compare each requested focus country with its peers on the catalog's indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.cells import evaluate_once
from yearbook.functions.measures import by_year
from yearbook.jobs import job
from yearbook.operators.catalog import filter_indicators
from yearbook.operators.growth import series_endpoints
from yearbook.operators.impute import filter_finite_cells
from yearbook.operators.peers import (
    deduplicate_requests,
    peer_gaps,
    requested_pairs,
    build_peer_comparison,
    build_standings,
    join_focus_series,
    join_peer_series,
)
from yearbook.operators.sizing import materialise_if_large
from yearbook.schema import SERIES_KEY
from yearbook.sources.tables import Tables

PAIR_KEYS = ["focus_country", "peer_country", "indicator_code"]


def _join_pair_series(requests: DataFrame, series: DataFrame) -> DataFrame:
    series = materialise_if_large(series)
    return join_peer_series(
        join_focus_series(requested_pairs(requests), series), series
    )


def compute_peer_gap_history(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Summarise how the gap (focus minus peer) changed over the years in which both countries have a value.

    Each series is collected into one row, so the joins shuffle one row per pair and indicator instead of one per year.
    """
    series = (
        filter_finite_cells(panel).groupBy(*SERIES_KEY).agg(by_year().alias("values"))
    )
    gaps_by_year = F.map_zip_with(
        "focus_values", "peer_values", lambda _, focus, peer: focus - peer
    )
    common_year_gaps = F.sort_array(
        F.filter(F.map_entries(gaps_by_year), lambda entry: entry["value"].isNotNull())
    )
    pairs = _join_pair_series(requests, series).select(
        *PAIR_KEYS, evaluate_once(common_year_gaps).alias("gaps")
    )
    pairs = pairs.filter(F.size("gaps") > 0)

    gap_signs = F.array_join(
        F.transform("gaps.value", lambda gap: F.when(gap > 0, "+").when(gap < 0, "-")),
        "",
    )
    first_entry = F.element_at("gaps", 1)
    last_entry = F.element_at("gaps", -1)
    return pairs.withColumn("leads", gap_signs).select(
        *PAIR_KEYS,
        F.size("gaps").cast("bigint").alias("common_years"),
        first_entry["key"].alias("first_year"),
        last_entry["key"].alias("last_year"),
        first_entry["value"].alias("first_gap"),
        last_entry["value"].alias("last_gap"),
        F.length(F.replace("leads", F.lit("-"))).cast("bigint").alias("years_above"),
        F.regexp_count("leads", F.lit(r"\+(?=-)|-(?=\+)"))
        .cast("bigint")
        .alias("lead_changes"),
        (F.abs(last_entry["value"]) < F.abs(first_entry["value"])).alias("narrowing"),
    )


def estimate_catch_up(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Estimate the years until the focus country reaches the peer's latest value at its past rate; null if never."""
    pairs = _join_pair_series(requests, series_endpoints(filter_finite_cells(panel)))
    gap = F.col("peer_value") - F.col("focus_value")
    annual_change = F.try_divide(
        F.col("focus_value") - F.col("focus_first_value"),
        F.col("focus_last_year") - F.col("focus_first_year"),
    )
    years_needed = F.when(gap == 0, 0.0).when(
        F.signum(gap) == F.signum(annual_change), F.try_divide(gap, annual_change)
    )
    return pairs.select(
        *PAIR_KEYS,
        gap.alias("distance"),
        annual_change.alias("pace"),
        years_needed.alias("years_needed"),
    )


@job
def compare_to_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested focus country with its peers on latest value, growth and rank."""
    tables = Tables(spark, data_dir)
    pairs = build_peer_comparison(
        deduplicate_requests(tables.requests),
        build_standings(tables.panel, tables.catalog),
    )
    return pairs.select("request_id", *PAIR_KEYS, *peer_gaps())


@job
def peer_gap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the gap between a focus country and each peer has narrowed, and how often the lead changed."""
    tables = Tables(spark, data_dir)
    return compute_peer_gap_history(
        tables.requests, filter_indicators(tables.panel, tables.catalog)
    )


@job
def peer_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many years a focus country needs to reach each peer's latest value."""
    tables = Tables(spark, data_dir)
    return estimate_catch_up(
        tables.requests, filter_indicators(tables.panel, tables.catalog)
    )
