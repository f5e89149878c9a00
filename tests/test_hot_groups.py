"""Tests for the skew-aware operators, checked against plain Python reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    force_large_data_paths,
    assert_same_rows,
    configured,
    create_df,
    collect_rows,
)
from yearbook.operators import skew
from yearbook.operators import neighbours as search
from yearbook.operators.components import connected_components
from yearbook.operators.impute import impute_series_median
from yearbook.operators.neighbours import nearest_neighbours
from yearbook.operators.ordering import (
    with_rank,
    with_running_min,
    with_running_sums,
    with_sequence,
)
from yearbook.operators.quantiles import medians, quantiles
from yearbook.operators.sizing import is_small, source_bytes
from yearbook.operators.skew import RangeSlices, skew_join
from yearbook.sources.scratch import materialize

SCHEMA = "id bigint, team string, score double"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with a hot key, a null key, many ties, null scores, signed zeros and both infinities."""
    rng = random.Random(1)
    edge_scores = [None, None, 0.0, -0.0, 7.0, 7.0, 7.0, math.inf, -math.inf]
    teams = ["hot"] * 8 + [None, None, "warm", "warm"]
    team_scores = [
        (rng.choice(teams), rng.choice([rng.choice(edge_scores), rng.uniform(-9, 9)]))
        for _ in range(400)
    ]
    team_scores += [("single", 1.0), ("pair", 1.0), ("pair", 2.0)] + [
        ("blank", None)
    ] * 30
    return [(row_id, *row) for row_id, row in enumerate(team_scores)]


@pytest.fixture(scope="module")
def scores(rows):
    scores_by_team = defaultdict(list)
    for _, team, score in rows:
        scores_by_team[team] += [] if score is None else [score]
    return scores_by_team


def test_rank_assigns_min_rank_to_ties_and_skips_nulls(
    spark, either_size, rows, scores
):
    ranked_df = with_rank(
        create_df(spark, rows, SCHEMA), ["team"], F.col("score"), "rank", count="ranked"
    )
    expected = [
        (
            row_id,
            None if score is None else 1 + sum(other > score for other in scores[team]),
            len(scores[team]),
        )
        for row_id, team, score in rows
    ]
    assert_same_rows(collect_rows(ranked_df, "id", "rank", "ranked"), expected)


def test_rank_without_partition_keys(spark, either_size):
    df = create_df(
        spark, [(row_id, None, float(row_id // 2)) for row_id in range(100)], SCHEMA
    )
    ranked_df = with_rank(df, [], F.col("score"), "rank")
    assert dict(collect_rows(ranked_df, "id", "rank")) == {
        row_id: 99 - row_id // 2 * 2 for row_id in range(100)
    }


def test_running_aggregates_include_ties(spark, either_size, rows):
    scored_rows = [row for row in rows if row[2] is not None]
    sums_df = with_running_sums(
        create_df(spark, scored_rows, SCHEMA),
        ["team"],
        F.col("score"),
        total=F.col("id"),
    )
    result_df = with_running_min(
        sums_df, ["team"], F.col("score"), -F.col("id"), "least"
    )
    expected = []
    for row_id, team, score in scored_rows:
        window_ids = [
            other[0] for other in scored_rows if other[1] == team and other[2] <= score
        ]
        expected.append((row_id, sum(window_ids), -max(window_ids)))
    assert_same_rows(collect_rows(result_df, "id", "total", "least"), expected)


def test_sequence_computes_lag_and_lead_across_slices(spark, either_size, rows):
    sequenced_df = with_sequence(
        create_df(spark, rows, SCHEMA), ["team"], ["id"], ["id"]
    )
    expected = []
    for team in {row[1] for row in rows}:
        ids = [row[0] for row in rows if row[1] == team]
        expected += zip(ids, range(1, len(ids) + 1), [None, *ids], [*ids[1:], None])
    assert_same_rows(
        collect_rows(sequenced_df, "id", "position", "previous.id", "next.id"), expected
    )


def test_medians_are_exact(spark, either_size, rows, scores):
    df = create_df(spark, rows, SCHEMA)
    expected = {
        team: statistics.median(values) for team, values in scores.items() if values
    }
    assert dict(collect_rows(medians(df, ["team"], "score", "median"))) == expected


def test_imputes_group_median_unless_key_is_null(spark, either_size, rows, scores):
    team_medians = {
        team: statistics.median(values)
        for team, values in scores.items()
        if values and team is not None
    }
    actual = collect_rows(
        impute_series_median(create_df(spark, rows, SCHEMA), "score", ["team"])
    )
    assert sorted(actual) == [
        (*row[:2], team_medians.get(row[1]) if row[2] is None else row[2])
        for row in rows
    ]


@pytest.mark.parametrize("pair", [(1e308, 1.7e308), (5e-324, 2.5e-323)])
def test_median_of_two_extreme_values_is_half_their_sum(spark, either_size, pair):
    df = create_df(
        spark, [(1, "a", pair[0]), (2, "a", pair[1]), (3, "a", None)], SCHEMA
    )
    assert max(collect_rows(impute_series_median(df, "score", ["team"]))) == (
        3,
        "a",
        (pair[0] + pair[1]) / 2,
    )


def test_median_of_opposite_infinities_is_null(spark, either_size):
    df = create_df(
        spark,
        [
            *((row_id, "a", (-1) ** row_id * math.inf) for row_id in range(40)),
            (40, "a", None),
        ],
        SCHEMA,
    )
    assert collect_rows(medians(df, ["team"], "score", "median")) == [("a", None)]
    assert collect_rows(
        impute_series_median(df, "score", ["team"]).where("id = 40")
    ) == [(40, "a", None)]


def test_quantiles_interpolate(spark, either_size, rows, scores):
    levels = {"least": 0.0, "tenth": 0.1, "upper": 0.75, "most": 1.0}
    df = create_df(spark, rows, SCHEMA).where("abs(score) < 100")
    finite = {
        team: [value for value in values if math.isfinite(value)]
        for team, values in scores.items()
        if values
    }
    expected = [
        (team, len(values), *np.quantile(values, list(levels.values())).tolist())
        for team, values in finite.items()
    ]
    assert_same_rows(
        collect_rows(quantiles(df, ["team"], "score", levels)),
        expected,
        tolerance=1e-12,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, either_size, rows, how):
    fact_df = create_df(spark, rows, SCHEMA)
    dim_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("pair", 3), (None, 4), ("unused", 5)],
        "team string, tag int",
    )
    assert Counter(collect_rows(skew_join(fact_df, dim_df, ["team"], how))) == Counter(
        collect_rows(fact_df.join(dim_df, "team", how))
    )


@pytest.mark.parametrize(
    "score", ["id", "1", "NULL", "100 + id / 1e12", "if(id % 2 = 0, 0, id)"]
)
def test_window_partition_size_is_bounded_for_hot_keys(spark, score):
    with force_large_data_paths(spark, slice_rows=500):
        team_expr = "if(id % 3 = 0, -1, id % 500) AS team"
        df = spark.range(30_000).selectExpr(
            "id", team_expr, f"double({score}) AS score"
        )
        slices = RangeSlices(materialize(df), ["team"], F.col("score"))
        sizes_df = slices.rows.select(F.count("*").over(slices.inside).alias("size"))
        assert sizes_df.agg(F.max("size")).first()[0] < 1500


def test_skew_join_distributes_duplicate_rows_across_partitions(spark):
    fact_df = spark.range(0, 30_000, 1, 32).selectExpr("if(id % 3 = 0, -1, id) AS key")
    dim_df = spark.range(-1, 30_000).withColumnRenamed("id", "key")
    with force_large_data_paths(spark, slice_rows=100), configured(
        spark, {"spark.sql.adaptive.enabled": False}
    ):
        partition_sizes = collect_rows(
            skew_join(fact_df, dim_df, ["key"]).groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert sum(count for (count,) in partition_sizes) == 30_000
    assert max(count for (count,) in partition_sizes) < 6000


def test_source_bytes_sums_distinct_sources(spark):
    first_df, second_df = (materialize(spark.range(1000)) for _ in range(2))
    assert source_bytes(first_df.join(first_df, "id")) == source_bytes(first_df)
    assert source_bytes(first_df.union(second_df)) == source_bytes(
        first_df
    ) + source_bytes(second_df)


def test_results_are_complete_when_hot_keys_exceed_max_slices(
    spark, rows, scores, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_SLICES", 2)
    df = create_df(spark, rows, SCHEMA)
    expected = {
        team: statistics.median(values) for team, values in scores.items() if values
    }
    with force_large_data_paths(spark):
        medians_df = medians(df, ["team"], "score", "median")
        assert dict(collect_rows(medians_df)) == expected
        joined_rows = sorted(
            collect_rows(skew_join(df, medians_df, ["team"]), "id", "median")
        )
    assert joined_rows == [
        (row_id, expected[team])
        for row_id, team, _ in rows
        if team and team in expected
    ]


def test_data_of_unknown_size_is_not_small(spark):
    known_size_df = create_df(spark, [(1, "a", 1.0)], SCHEMA)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), SCHEMA)
    assert is_small(known_size_df)
    assert not is_small(known_size_df.union(unknown_size_df))


def test_connected_components_of_long_chains_stars_and_cycles(spark, either_size):
    chain = random.Random(2).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((250, leaf) for leaf in range(200, 250))]
    edges += [(301, 302), (302, 303), (303, 301), (302, 301), (400, 400)]
    expected = {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys(range(201, 251), 200),
        302: 301,
        303: 301,
    }
    assert sorted(
        collect_rows(connected_components(create_df(spark, edges, "a int, b int")))
    ) == sorted(expected.items())


@pytest.mark.parametrize("count", [1, 4, 3000])
def test_nearest_neighbours_are_exact(spark, count):
    rng = np.random.default_rng(3)
    points = np.where(
        rng.random((count, 5)) < 0.3, 0.5, rng.random((count, 5)).round(2)
    )
    points[: count // 3] = points[0]
    point_rows = [(str(index), point.tolist()) for index, point in enumerate(points)]
    df = create_df(spark, point_rows, "id string, vector array<double>")

    actual = defaultdict(list)
    for point_id, _, neighbour, distance in sorted(
        collect_rows(nearest_neighbours(df, "id", 5))
    ):
        actual[int(point_id)].append((int(neighbour), distance))
    for index, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        neighbours = [neighbour for neighbour, _ in actual[index]]
        assert len({index, *neighbours}) == min(count, 6)
        assert [distance for _, distance in actual[index]] == pytest.approx(
            distances[neighbours]
        )
        assert distances[neighbours] == pytest.approx(np.sort(distances)[1:6])


@pytest.mark.parametrize("dimensions", [8, 30])
def test_multi_cell_neighbour_search_has_high_recall_and_bounded_groups(
    spark, monkeypatch, dimensions
):
    points = np.random.default_rng(dimensions).random((6400, dimensions))
    df = create_df(
        spark,
        zip(map(str, range(len(points))), points.tolist()),
        "id string, vector array<double>",
    )
    group_sizes = []
    original_in_tiles = search._in_tiles

    def record_group_sizes(*args):
        tiles_df = original_in_tiles(*args)
        group_sizes.extend(
            size
            for *_, size in tiles_df.groupBy("cell", "guests", "hosts")
            .count()
            .collect()
        )
        return tiles_df

    monkeypatch.setattr(search, "BLOCK_POINTS", 200)
    monkeypatch.setattr(search, "_in_tiles", record_group_sizes)
    actual = (
        nearest_neighbours(df, "id", 5).toPandas().astype({"id": int, "neighbour": int})
    )
    kth_distances = np.array(
        [np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points]
    )
    assert len(actual) == 5 * len(points) and max(group_sizes) < 300
    assert np.allclose(
        actual["distance"],
        np.linalg.norm(points[actual["id"]] - points[actual["neighbour"]], axis=1),
    )
    assert (actual["distance"] <= kth_distances[actual["id"]] + 1e-9).mean() > 0.95
