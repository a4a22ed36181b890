"""Tests comparing the generic operators with brute-force implementations on skewed data."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import at, sorted_rows
from tickwarden.operators.changes import keep_changes
from tickwarden.operators.clustering import kmeans
from tickwarden.operators.components import connected_components
from tickwarden.operators.forests import resolve_roots
from tickwarden.operators.ordered import (
    SLICE,
    OrderedFrame,
    running_max,
    running_min,
    running_sum,
)
from tickwarden.operators.percentiles import exact_percentiles
from tickwarden.operators.reachability import earliest_arrivals
from tickwarden.operators.selection import latest_per_key, top_n_per_key
from tickwarden.operators.temporal import (
    asof_join,
    range_join_min,
    with_trailing_aggregates,
)

SCHEMA = "key string, time timestamp, id bigint, value bigint"


def make_skewed_rows(seed: int, num_rows: int = 300) -> list[tuple]:
    rng = Random(seed)
    keys = ["hot"] * 8 + ["a", "z", None]
    return [
        (rng.choice(keys), at(rng.randrange(100)), id_, rng.choice([None, *range(20)]))
        for id_ in range(num_rows)
    ]


def aggregate(agg_func, rows):
    values = [row[3] for row in rows if row[3] is not None]
    return agg_func(values) if values else None


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark_at_scale):
    df = spark_at_scale.range(8000).selectExpr("'hot' AS key", "0 AS time", "id")
    slice_sizes = (
        OrderedFrame.of(df, ["key"], ["time", "id"]).sliced.groupBy(SLICE).count()
    )
    assert max(size for _, size in slice_sizes.collect()) < 2000


def test_running_aggregates(either_spark):
    rows = make_skewed_rows(1)
    ordered = OrderedFrame.of(
        either_spark.createDataFrame(rows, SCHEMA), ["key"], ["time", "id"]
    )
    result = (
        ordered.numbered("n")
        .running(sum=running_sum("value"), low=running_min("value"))
        .before(high=running_max("value"))
        .rows
    )
    expected = []
    for row in rows:
        preceding = [
            other for other in rows if other[0] == row[0] and other[1:3] < row[1:3]
        ]
        frame = [*preceding, row]
        expected.append(
            (
                row[2],
                len(frame),
                aggregate(sum, frame),
                aggregate(min, frame),
                aggregate(max, preceding),
            )
        )
    assert sorted_rows(result, "id", "n", "sum", "low", "high") == expected


def test_trailing_window_aggregates(either_spark):
    rows = make_skewed_rows(2)
    duration = timedelta(seconds=30)
    result = with_trailing_aggregates(
        either_spark.createDataFrame(rows, SCHEMA),
        ["key"],
        "time",
        duration,
        sum=running_sum("value"),
        high=running_max("value"),
    )
    frames = {
        row[2]: [
            o for o in rows if o[0] == row[0] and row[1] - duration < o[1] <= row[1]
        ]
        for row in rows
    }
    expected = [
        (id_, aggregate(sum, frame), aggregate(max, frame))
        for id_, frame in frames.items()
    ]
    assert sorted_rows(result, "id", "sum", "high") == expected


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(either_spark, forward):
    rows = make_skewed_rows(3)
    versions = make_skewed_rows(4, 60)
    tolerance = timedelta(seconds=3)
    left, right = (
        either_spark.createDataFrame(side, SCHEMA) for side in (rows, versions)
    )
    result = asof_join(
        left,
        right,
        ["key"],
        at="time",
        order=["time", "id"],
        name="match",
        within=tolerance,
        forward=forward,
    )

    def find_match_id(key, time):
        start, end = (time, time + tolerance) if forward else (time - tolerance, time)
        candidates = [
            version[1:3]
            for version in versions
            if key and version[0] == key and start <= version[1] <= end
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    assert sorted_rows(result.selectExpr("id", "match.id AS matched")) == [
        (row[2], find_match_id(*row[:2])) for row in rows
    ]


def test_range_join_min(spark_at_scale):
    rng = Random(9)
    events = [
        (key, time + timedelta(microseconds=rng.randrange(3)), *rest)
        for key, time, *rest in make_skewed_rows(9)
    ]
    durations = [timedelta(seconds=seconds) for seconds in (0, 1e-6, 0.5, 1, 3, 5)]
    intervals = [
        (key, time, time + rng.choice(durations), id_)
        for key, time, id_, _ in make_skewed_rows(10)
    ]
    result = range_join_min(
        spark_at_scale.createDataFrame(
            intervals, "key string, first timestamp, last timestamp, id bigint"
        ),
        spark_at_scale.createDataFrame(events, SCHEMA),
        ["key"],
        start="first",
        end="last",
        longest=durations[-1],
        name="lowest",
    )

    def find_min_in_range(key, start, end):
        return aggregate(
            min,
            [
                event
                for event in events
                if key and event[0] == key and start <= event[1] <= end
            ],
        )

    assert sorted_rows(result, "id", "lowest") == [
        (interval[3], find_min_in_range(*interval[:3])) for interval in intervals
    ]


def test_kmeans_reseeds_empty_cluster(spark, monkeypatch):
    # With these initial centroids, both points in the middle cluster get reassigned, leaving it empty.
    monkeypatch.setattr(
        "tickwarden.operators.clustering._seed",
        lambda *_: np.array([[-9.0], [10.0], [29.0]]),
    )
    points = spark.createDataFrame(
        enumerate([[0.0], [1.0], [19.0], [21.0]]), "id bigint, vector array<double>"
    )
    assignments, centroids = kmeans(points, 3)
    assert sorted_rows(assignments, "id", "cluster") == [(0, 0), (1, 0), (2, 1), (3, 2)]
    assert centroids.ravel().tolist() == [0.5, 19, 21]


def test_top_n_and_latest_per_key(spark):
    df = spark.range(3000).selectExpr(
        "id % 2 AS key", "id", "if(id > 2990, NULL, id) AS value"
    )
    for n in (2, 1200):
        top_df = top_n_per_key(df, ["key"], [F.desc("id")], n, "rank")
        assert sorted_rows(top_df, "id", "rank") == [
            (id_, (2999 - id_) // 2 + 1) for id_ in range(3000 - 2 * n, 3000)
        ]
    assert sorted_rows(latest_per_key(df, ["key"], ["id"])) == [
        (0, 2998, None),
        (1, 2999, None),
    ]


def test_exact_percentiles(either_spark):
    rows = make_skewed_rows(5)
    quantiles = {"low": 0.0, "middle": 0.5, "high": 0.99}
    result = exact_percentiles(
        either_spark.createDataFrame(rows, SCHEMA), ["key"], "value", quantiles
    ).collect()
    assert len(result) == 4
    for key, *percentiles in result:
        values = aggregate(list, [row for row in rows if row[0] == key])
        assert percentiles == pytest.approx(
            np.quantile(values, list(quantiles.values()))
        )


@pytest.mark.parametrize("threshold", [7, 150])
def test_keep_changes_detects_gradual_drift_across_slices(either_spark, threshold):
    df = either_spark.range(400).selectExpr(
        "if(id < 380, 'hot', 'other') AS key", "id", "id AS value"
    )
    changes = keep_changes(
        OrderedFrame.of(df, ["key"], ["id"]),
        ["value"],
        lambda baseline, current: current[0] - baseline[0] >= threshold,
    )
    assert [id_ for (id_,) in sorted_rows(changes, "id")] == [
        *range(0, 380, threshold),
        *range(380, 400, threshold),
    ]


@pytest.mark.parametrize("threshold", [2, 9])
def test_keep_changes_matches_sequential_scan_per_key(spark, threshold):
    def has_changed(baseline, current):
        return baseline[0] != current[0] or abs(current[1] - baseline[1]) > threshold

    rng = Random(threshold)
    rows = []
    expected = []
    price = None
    volume = 0
    for key, num_rows in {None: 900, "hot": 1900, "rare": 3, "other": 400}.items():
        baseline = None
        for _ in range(num_rows):
            price = rng.choice([None, 1.0, 2.0]) if rng.random() < 0.003 else price
            volume += rng.choice([-1, 0, 1])
            if baseline is None or has_changed(baseline, (price, volume)):
                baseline = price, volume
                expected.append((len(rows),))
            rows.append((key, len(rows), price, volume))

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    df = session.createDataFrame(
        rows, "key string, id bigint, price double, volume bigint"
    )
    assert (
        sorted_rows(
            keep_changes(
                OrderedFrame.of(df, ["key"], ["id"]), ["price", "volume"], has_changed
            ),
            "id",
        )
        == expected
    )


def test_connected_components(either_spark):
    rng = Random(6)
    nodes = rng.sample(range(-5000, 5000), 700)
    chain = nodes[:400]
    star = nodes[400:698]
    pair = nodes[698:]
    edges = [*zip(chain, chain[1:]), *((leaf, max(star)) for leaf in star)]
    edges += [tuple(pair), tuple(pair[::-1]), (9999, 9999)]
    rng.shuffle(edges)
    result = connected_components(
        either_spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = sorted(
        (node, min(component), len(component))
        for component in (chain, star, pair)
        for node in component
    )
    assert sorted_rows(result, "node", "component", "size") == expected


@pytest.mark.parametrize("batches_per_chunk", [1, 1000])
def test_resolve_roots(spark_at_scale, batches_per_chunk):
    rng = Random(7)
    parents = {("big", node): node - 1 for node in range(1, 40)} | {
        ("big", 0): None,
        ("big", 40): 999,
    }
    parents |= {("big", 41): 42, ("big", 42): 43, ("big", 43): 41, ("big", 44): 44}
    parents |= {("big", node): rng.randrange(node) for node in range(45, 150)}
    parents |= {("big", -1): 150, ("big", 150): -1, ("big", -2): 149, ("big", 151): -2}
    parents |= {("small", 1): 0, ("small", 2): 1}
    nodes = spark_at_scale.createDataFrame(
        [(*node, parent, 1) for node, parent in parents.items()],
        "tree string, node long, parent long, weight long",
    )

    paths = {}
    for tree, node in parents:
        path = [node]
        while (tree, parents[tree, path[-1]]) in parents and len(path) <= len(parents):
            path.append(parents[tree, path[-1]])
        paths[tree, node] = path if len(path) <= len(parents) else []
    subtree_weights = Counter(
        (tree, ancestor) for (tree, _), path in paths.items() for ancestor in path
    )
    expected = [
        (
            (
                tree,
                node,
                path[-1],
                len(path) - 1,
                parents[tree, path[-1]] is not None,
                subtree_weights[tree, node],
            )
            if path
            else (tree, node, None, None, None, None)
        )
        for (tree, node), path in sorted(paths.items())
    ]
    assert (
        sorted_rows(
            resolve_roots(nodes, ["tree"], batches_per_chunk).drop("parent", "weight")
        )
        == expected
    )


def test_earliest_arrivals(either_spark):
    rng = Random(8)
    edges = [
        ("g", at(rng.randrange(50)), f"n{rng.randrange(60)}", f"n{rng.randrange(60)}")
        for _ in range(200)
    ]
    edges += [("g", at(60), f"c{step + 1}", f"c{step}") for step in range(30)] + [
        ("other", at(70), "c0", "x")
    ]
    expected = defaultdict(
        lambda: at(999), {("g", "n0"): at(5), ("g", "n1"): at(45), ("g", "c30"): at(60)}
    )
    start_nodes = [(*node, time) for node, time in expected.items()]
    result = earliest_arrivals(
        either_spark.createDataFrame(
            start_nodes, "graph string, node string, reached_at timestamp"
        ),
        either_spark.createDataFrame(
            edges, "graph string, hop_time timestamp, node string, next_node string"
        ),
    )
    for _ in edges:
        for graph, time, node, next_node in edges:
            if expected[graph, node] <= time < expected[graph, next_node]:
                expected[graph, next_node] = time
    assert sorted_rows(result) == sorted(
        (*node, time) for node, time in expected.items() if time < at(999)
    )
