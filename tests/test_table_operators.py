"""Tests for ranking, quantiles, graphs, data quality checks and clustering with skewed keys and many small tasks."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeground.operators import checks, clustering, graph, joins, quantiles
from homeground.operators.clustering import k_means
from homeground.operators.columns import transform_matching
from homeground.operators.graph import connected_components, find_nearest_targets
from homeground.operators.ranking import running_totals, top_n_per_key, with_next_value
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_by_key, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def generate_skewed_rows():
    """Return (key, x, y) rows dominated by one hot key, about a third of whose rows share the same x."""
    rng = random.Random(1)
    rows = [
        ("hot", rng.choice([7.0, rng.gauss(0, 100), rng.random()]), rng.random())
        for _ in range(2500)
    ]
    rows += [
        (
            f"key{rng.randrange(30)}",
            float(rng.randrange(-3, 9)),
            rng.choice([None, math.nan, 0.5]),
        )
        for _ in range(200)
    ]
    return [
        *rows,
        *[("blank", None, math.nan)] * 60,
        ("hot", math.nan, None),
        (None, 1.0, 1.0),
    ]


@pytest.mark.parametrize(
    ("max_group_rows", "max_broadcast_keys"), [(10_000, 100), (8, 100), (8, 1)]
)
def test_quantiles_are_exact_for_every_strategy(
    spark, monkeypatch, max_group_rows, max_broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_keys)
    quantile_specs = {
        "low": ("x", 0.1),
        "middle": ("x", 0.5),
        "top": ("x", 1.0),
        "other": ("y", 0.5),
    }
    groups = defaultdict(lambda: {"x": [], "y": []})
    for key, *values in generate_skewed_rows():
        for name, value in zip("xy", values):
            groups[key][name] += [] if value is None or math.isnan(value) else [value]
    expected = [
        {"key": key, "valued": len(values["x"])}
        | {
            name: float(np.quantile(values[column], q)) if values[column] else None
            for name, (column, q) in quantile_specs.items()
        }
        for key, values in groups.items()
        if key is not None
    ]
    df = create_df(spark, generate_skewed_rows(), "key string, x double, y double")
    result = quantiles.exact_quantiles(
        df,
        ["key"],
        quantile_specs,
        F.count("x").alias("valued"),
        max_group_rows=max_group_rows,
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("max_rows", "max_broadcast_keys"), [(10_000, 100), (50, 100), (50, 0)]
)
@pytest.mark.parametrize(
    "listed",
    [["hot", "key1", "unused", None], ["key1"]],
    ids=["hot listed", "hot unlisted"],
)
def test_unique_lookup_join_returns_all_matches_for_every_strategy(
    spark, monkeypatch, listed, max_rows, max_broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_keys)
    rows = [(key, number) for number, (key, *_) in enumerate(generate_skewed_rows())]
    lookup_df = create_df(
        spark, [(key, f"name of {key}") for key in listed], "key string, name string"
    )
    result = joins.join_unique_lookup(
        create_df(spark, rows, "key string, number int"), lookup_df, ["key"], max_rows
    )
    expected = [
        (key, number, f"name of {key}") for key, number in rows if key and key in listed
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


@pytest.mark.parametrize("max_rows", [3, 100])
def test_group_median_reuses_precomputed_hot_keys(spark, monkeypatch, max_rows):
    rows = [*(("hot", x) for x in (1.0, 2.0, 4.0, 9.0)), ("small", 5.0), (None, 6.0)]
    df = create_df(spark, rows, "key string, x double")
    skew = joins.KeySkew.of(df, ["key"], max_rows)
    monkeypatch.delattr(joins, "hot_keys")
    result = quantiles.with_group_median(df, ["key"], "median", "x", skew)
    assert sorted(result.collect()) == [
        *((*row, 3.0) for row in rows[:4]),
        ("small", 5.0, 5.0),
    ]


def test_detects_hot_keys_by_sampling(spark):
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 20 END AS key"
    )
    assert joins.hot_keys(df, ["key"], max_rows=40_000).collect() == [(-1,)]
    assert joins.hot_keys(df, ["key"], max_rows=400_000) is None


@pytest.mark.parametrize("max_rows", [1, 100, 10_000])
def test_running_totals_accumulate_across_partitions(spark, max_rows):
    rows = [
        (key, x, n % 5)
        for n, (key, x, _) in enumerate(generate_skewed_rows())
        if key and x is not None and x == x
    ]
    df = create_df(spark, rows, "key string, x double, w int")
    result = running_totals(df, ["key"], "x", {"w": F.col("w")}, max_rows)
    assert len(actual_rows := collect_rows(result)) == len({row[:2] for row in rows})
    for row in actual_rows:
        group = [(x, w) for key, x, w in rows if key == row["key"]]
        assert row["w"] == sum(w for x, w in group if x == row["x"])
        assert (row["w_below"], row["w_total"]) == (
            sum(w for x, w in group if x < row["x"]),
            sum(w for _, w in group),
        )


@pytest.mark.parametrize("max_rows", [1, 100, 10_000])
def test_next_value_crosses_partition_boundaries(spark, max_rows):
    rows = [("hot", n) for n in range(500)] + [
        ("other", 3),
        ("other", 4),
        ("single", 1),
    ]
    result = collect_by_key(
        with_next_value(
            create_df(spark, rows, "key string, n int"), ["key"], "n", "next", max_rows
        ),
        "key",
        "n",
    )
    assert {key: row["next"] for key, row in result.items()} == {
        (k, n): n + 1 if (k, n + 1) in rows else None for k, n in rows
    }


def test_top_n_per_key(spark):
    df = create_df(
        spark, [("a", n) for n in range(100)] + [("b", 5)], "key string, n int"
    )
    result = top_n_per_key(df, ["key"], [F.desc("n")], 2)
    assert sorted(map(tuple, result.collect())) == [
        ("a", 98, 2),
        ("a", 99, 1),
        ("b", 5, 1),
    ]


def generate_graph_edges():
    """Return an edge list with a long shuffled path, duplicate edges, a star, random edges and a self-loop."""
    rng = random.Random(2)
    path_edges = list(pairwise(rng.sample(range(120), 120)))
    random_edges = [
        (rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)
    ]
    return [
        *path_edges,
        *path_edges[:5],
        *[(300, leaf) for leaf in range(200, 300)],
        *random_edges,
        (999, 999),
    ]


@pytest.mark.parametrize(
    ("links", "per_task"),
    [(generate_graph_edges(), 40), (generate_graph_edges(), 1000), ([], 1)],
    ids=["passes", "single", "empty"],
)
def test_connected_components(spark, monkeypatch, links, per_task):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", per_task)
    result = connected_components(
        create_df(spark, [*links, (None, 1)], "a bigint, b bigint")
    )
    assert dict(result.collect()) == brute.find_connected_components(
        {node for edge in links for node in edge}, links
    )


def test_nearest_target_breaks_ties_by_lowest_id(spark):
    edges = [edge for edge in generate_graph_edges() if edge[0] >= 200] + list(
        pairwise(range(9))
    )
    targets = [0, 8, 250, 240, 510, 520, 4242]
    expected = {target: (0, target) for target in targets}
    for _ in edges:
        for a, b in edges + [edge[::-1] for edge in edges]:
            if a in expected:
                expected[b] = min(
                    expected.get(b, (math.inf,)), (expected[a][0] + 1, expected[a][1])
                )
    result = find_nearest_targets(
        create_df(spark, edges, "a int, b int"),
        create_df(spark, [(t,) for t in targets], "node int"),
    )
    assert {row.node: (row.steps, row.target) for row in result.collect()} == expected


@pytest.mark.parametrize(
    ("rows", "passing"),
    [
        (
            [("a", "x", 1.0), ("b", "y", 1.05)],
            "one some more distinct unique filled domain sums first",
        ),
        ([("c", "z", None), ("c", None, 1.0), (None, None, 1.1)], "more"),
        ([], "unique filled domain sums"),
    ],
)
def test_each_check_can_pass_and_fail(spark, rows, passing):
    df = create_df(spark, rows, "id string, label string, total double")
    is_a = F.col("id") == "a"
    report = checks.run_checks(
        df,
        [
            checks.expect_one_row("one", is_a),
            checks.expect_any_rows("some", is_a),
            checks.expect_row_count_above("more", 1),
            checks.expect_distinct_count("distinct", "id", 2),
            checks.unique("unique", "id"),
            checks.expect_not_null("filled", "id"),
            checks.expect_values_in_set("domain", "label", "xy"),
            checks.expect_approx_equal(
                "sums", "total", F.lit(1.0), 0.1, where=F.isnotnull("id")
            ),
            checks.expect_first_match(
                "first", F.isnotnull("id"), "id", F.col("label") == "x"
            ),
            checks.expect_columns("columns", df, ["id", "absent"]),
        ],
    )
    results = collect_rows(report)
    assert [row["check_name"] for row in results if row["passed"]] == passing.split()
    assert None not in [value for row in results for value in row.values()]
    with pytest.raises(checks.ChecksFailedError, match="columns"):
        checks.require_checks_passed(report)


@pytest.mark.parametrize("distinct", [0, 1, 3, 8, 9])
def test_k_means_uses_as_many_clusters_as_possible(spark, distinct):
    points = [(n * 1e-6, 0.1) for n in range(distinct)] * 3
    result = collect_rows(
        k_means(
            create_df(spark, points, "x double, y double").coalesce(2),
            ["x", "y"],
            8,
            "cluster",
        )
    )
    cluster_ids = [
        cluster for _, cluster in sorted({(row["x"], row["cluster"]) for row in result})
    ]
    assert len(cluster_ids) == distinct and cluster_ids == sorted(cluster_ids)
    assert set(cluster_ids) == set(range(1, min(distinct, 8) + 1))


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(
            create_df(spark, [(n / 7,) for n in range(20)], "x double"),
            ["x"],
            3,
            "cluster",
        )


def test_transforms_only_columns_matching_pattern(spark):
    df = create_df(
        spark, [(1, 2, 3)], "rent_2024 int, place_2020_id int, value_2031 int"
    )
    assert tuple(transform_matching(df, r"_\d{4}$", F.negative).first()) == (-1, 2, -3)


def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(spark):
    df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "element_at(array(0, NULL, id), int(id % 3) + 1) AS key"
    )
    lookup_df = spark.range(100, numPartitions=1).selectExpr(
        "id AS key", "-id AS value"
    )
    joined_df = joins.join_salted(
        df, lookup_df, ["key"], F.col("id"), "left"
    ).withColumn("task", F.spark_partition_id())
    rows_by_id = collect_by_key(joined_df, "id")
    assert [rows_by_id[n]["value"] for n in range(3000)] == [
        [0, None, -n if n < 100 else None][n % 3] for n in range(3000)
    ]
    assert len({row["task"] for row in rows_by_id.values() if row["key"] == 0}) > 3
