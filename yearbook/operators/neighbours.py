"""Approximate nearest neighbour search using an inverted file (IVF) index to avoid an all-pairs comparison.

Centroids fitted to a bounded sample partition the points into cells, and each point probes the cells of its nearest
centroids. The probe count is calibrated with a brute-force search for a set of holdout points: it is the smallest
count that achieves `TARGET_RECALL` on them. Results are exact when all points fit in a single cell.
Both the queries and the candidates of a cell are split into blocks, so group size does not grow with the table.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions import distances
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.sources.scratch import materialize

# Pickle the search module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(distances)

BLOCK_POINTS = 4096
MAX_CELLS = 2**12
SAMPLES_PER_CELL = 32
TRIAL_POINTS = 512
TARGET_RECALL = 0.98


def _sample_vectors(sites: DataFrame, count: int) -> np.ndarray:
    return np.array(
        [
            row.vector
            for row in sites.orderBy(F.xxhash64("site"), "site")
            .select("vector")
            .take(count)
        ]
    )


def _nearest_cells(centroids: Broadcast, count: int) -> Column:
    @F.pandas_udf("array<int>")
    def nearest_cells(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                distances.nearest(np.stack(vectors), centroids.value, count)[0].astype(
                    np.int32
                )
            )
        )

    return nearest_cells.asNondeterministic()("vector")


def _top_k_by_distance(hits: DataFrame, by: str, k: int) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(by).orderBy("distance", "members")
    )
    return hits.withColumn("place", row_number).where(F.col("place") <= k)


def _estimate_probe_count(
    candidates: DataFrame, centroids: np.ndarray, holdout: np.ndarray, k: int
) -> int:
    """Return the number of cells that the holdout points must probe to reach `TARGET_RECALL`."""

    def search_exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            indices, dists = distances.nearest(holdout, np.stack(batch["vector"]), k)
            query_ids = np.repeat(np.arange(len(holdout)), indices.shape[1])
            yield batch[["cell", "members"]].iloc[indices.ravel()].assign(
                trial=query_ids, distance=dists.ravel()
            )

    hits = candidates.mapInPandas(
        search_exact, "cell int, members array<string>, trial bigint, distance double"
    )
    ground_truth = (
        _top_k_by_distance(hits, "trial", k)
        .where("place > 1")
        .select("trial", "cell")
        .toPandas()
    )
    probe_ranks = np.argsort(
        distances.nearest(holdout, centroids, len(centroids))[0], axis=1
    )
    return (
        int(
            np.quantile(
                probe_ranks[ground_truth["trial"], ground_truth["cell"]],
                TARGET_RECALL,
                method="higher",
            )
        )
        + 1
    )


def _in_tiles(
    rows: DataFrame, blocks: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each row into one `side` block of its cell and replicate it for every `other_side` block."""
    block_id = F.pmod(F.xxhash64("site"), side)
    other_block_id = F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
    return (
        skew_join(rows, blocks, ["cell"])
        .select(*rows.columns, block_id, other_block_id)
        .toDF(*rows.columns, side, other_side)
    )


def _find_nearest_sites(sites: DataFrame, k: int) -> DataFrame:
    """Return the `members` and `distance` of the `k` nearest sites for each `site`, including itself."""
    num_cells = min(math.ceil(sites.count() / BLOCK_POINTS), MAX_CELLS)
    if num_cells <= 1:
        queries = candidates = sites.withColumn("cell", F.lit(0))
    else:
        # Exclude the holdout points from centroid fitting so that they do not bias the recall estimate.
        holdout, training = np.split(
            _sample_vectors(sites, TRIAL_POINTS + num_cells * SAMPLES_PER_CELL),
            [TRIAL_POINTS],
        )
        centroids = sites.sparkSession.sparkContext.broadcast(
            distances.fit_centroids(training, num_cells)
        )
        candidates = materialize(
            sites.withColumn("cell", _nearest_cells(centroids, 1)[0])
        )
        probed_cells = _nearest_cells(
            centroids, _estimate_probe_count(candidates, centroids.value, holdout, k)
        )
        queries = materialize(sites.withColumn("cell", probed_cells)).withColumn(
            "cell", F.explode("cell")
        )

    def count_blocks(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_POINTS).alias(side))

    def search_tile(
        query_block: pd.DataFrame, candidate_block: pd.DataFrame
    ) -> pd.DataFrame:
        if query_block.empty or candidate_block.empty:
            return pd.DataFrame()
        indices, dists = distances.nearest(
            np.stack(query_block["vector"]), np.stack(candidate_block["vector"]), k
        )
        query_ids = np.repeat(query_block["site"].to_numpy(), indices.shape[1])
        return (
            candidate_block[["members"]]
            .iloc[indices.ravel()]
            .assign(site=query_ids, distance=dists.ravel())
        )

    tile_key = ["cell", "guests", "hosts"]
    blocks = materialize(
        count_blocks(queries, "guests").join(count_blocks(candidates, "hosts"), "cell")
    )
    query_tiles = _in_tiles(queries.drop("members"), blocks, "guests", "hosts").groupBy(
        *tile_key
    )
    candidate_tiles = _in_tiles(candidates, blocks, "hosts", "guests").groupBy(
        *tile_key
    )
    hits = query_tiles.cogroup(candidate_tiles).applyInPandas(
        search_tile, "site string, members array<string>, distance double"
    )
    return _top_k_by_distance(hits, "site", k)


def nearest_neighbours(points: DataFrame, name: str, k: int) -> DataFrame:
    """Return the `k` nearest neighbours of each `name` by `vector`, as `position`, `neighbour` and `distance`.

    Identical vectors are deduplicated into one site and searched once. Each site keeps at most `k` + 1 names,
    since no neighbour list can need more.
    """
    points = materialise_if_large(points.select(name, "vector"))
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy(name))
    sites = materialize(
        points.withColumn("place", row_number)
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.min(name).alias("site"), F.collect_list(name).alias("members"))
    )
    hits = _find_nearest_sites(sites, k + 1).select(
        "site", "distance", F.explode("members").alias("neighbour")
    )
    closest = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), 1, k + 1
    )
    neighbour_lists = materialize(
        hits.groupBy("site")
        .agg(closest.alias("closest"))
        .join(sites.drop("members"), "site")
    )

    neighbours = F.slice(
        F.filter("closest", lambda hit: hit["neighbour"] != F.col(name)), 1, k
    )
    numbered = skew_join(points, neighbour_lists, ["vector"]).select(
        name, F.posexplode(neighbours).alias("index", "hit")
    )
    return numbered.select(
        name,
        (F.col("index") + 1).cast("bigint").alias("position"),
        "hit.neighbour",
        "hit.distance",
    )
