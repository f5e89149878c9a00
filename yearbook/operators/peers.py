"""Compare a focus country with its peers. Popular countries appear in most requests, so all joins handle skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.operators.catalog import Catalog, filter_indicators
from yearbook.operators.growth import compute_series_growth
from yearbook.operators.ordering import with_rank
from yearbook.operators.sizing import materialise_if_large, shuffle_partitions
from yearbook.operators.skew import skew_join
from yearbook.schema import (
    FIRST_VALUE,
    FIRST_YEAR,
    PERCENT_GROWTH,
    INDICATOR_KEY,
    LAST_VALUE,
    LAST_YEAR,
    GROWTH_RANK,
)

_SHORT_NAMES = {
    "country_name": "country",
    FIRST_YEAR: "first_year",
    LAST_YEAR: "last_year",
    FIRST_VALUE: "first_value",
    LAST_VALUE: "value",
    PERCENT_GROWTH: "growth",
    GROWTH_RANK: "rank",
}


def build_standings(panel: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute growth and cross-country rank for the catalog's series, materialising large results for reuse."""
    growth_df = compute_series_growth(filter_indicators(panel, catalog))
    return materialise_if_large(
        with_rank(
            growth_df, INDICATOR_KEY, F.col(PERCENT_GROWTH), GROWTH_RANK, count="ranked"
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests. Each one fans out into many rows, so even small inputs are repartitioned."""
    distinct_requests = requests.select(
        "request_id", "focus_country", "peer_countries"
    ).distinct()
    return distinct_requests.repartition(shuffle_partitions(requests), "request_id")


def distinct_peer_names() -> Column:
    """Return a request's distinct, non-null peer names, excluding the focus country."""
    peer_names = F.array_distinct(F.array_compact("peer_countries"))
    return F.array_except(peer_names, F.array("focus_country"))


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct (`focus_country`, `peer_country`) pairs across all requests."""
    return requests.select(
        "focus_country", F.explode(distinct_peer_names()).alias("peer_country")
    ).distinct()


def _prefix_columns(series: DataFrame, prefix: str) -> DataFrame:
    names = (
        name if name in INDICATOR_KEY else f"{prefix}_{_SHORT_NAMES.get(name, name)}"
        for name in series.columns
    )
    return series.toDF(*names)


def join_focus_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Join `series` on `focus_country` as `focus_*` columns, giving one row per input row and indicator."""
    return skew_join(df, _prefix_columns(series, "focus"), ["focus_country"])


def join_peer_series(df: DataFrame, series: DataFrame, how: str = "inner") -> DataFrame:
    """Join `series` on `peer_country` and indicator as `peer_*` columns."""
    return skew_join(
        df, _prefix_columns(series, "peer"), ["peer_country", *INDICATOR_KEY], how
    )


def build_peer_comparison(
    requests: DataFrame, ranking: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per request, focus country indicator and peer. Requests must already be deduplicated.

    With `how="left"`, peers missing the indicator are kept, and a request with no peers gets one null peer.
    """
    exploded_df = join_focus_series(requests, ranking).withColumn(
        "peer_country", F.explode_outer(distinct_peer_names())
    )
    return join_peer_series(exploded_df.drop("peer_countries"), ranking, how)


def peer_gaps() -> list[Column]:
    """Return the focus-minus-peer differences in latest value, growth (in percentage points) and rank."""
    measures = ("value", "growth", "rank")
    return [
        (F.col(f"focus_{name}") - F.col(f"peer_{name}")).alias(f"{name}_gap")
        for name in measures
    ]


def compare_to_peers(ranking: DataFrame, focus: str, peers: Sequence[str]) -> DataFrame:
    """Compute the gaps between the focus country and each peer for every indicator they share in `ranking`."""
    selected_df = materialise_if_large(
        ranking.filter(F.col("country_name").isin(focus, *peers))
    )
    is_focus = F.col("country_name") == focus
    pairs = skew_join(
        _prefix_columns(selected_df.filter(~is_focus), "peer"),
        _prefix_columns(selected_df.filter(is_focus), "focus"),
        INDICATOR_KEY,
    )
    return pairs.select("focus_country", "peer_country", *INDICATOR_KEY, *peer_gaps())
