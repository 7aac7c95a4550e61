"""Tests for the data shuffled by the most expensive jobs, and for their handling of edge-case rows."""

import math
import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from homeground.operators.joins import TASK_COLUMN, Colocation
from homeground.operators.proximity import locate
from homeground.plans import overlays, revisions
from homeground.plans.home_values import GROWTH, VALUE
from homeground.plans.study import Study
from tests.brute_force import box
from tests.support import assert_same_rows, geometry, layer, make_timestamp


def get_shuffles(df):
    """Return the partition keys and input columns of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan
    )
    return [
        (re.findall(r"(\w+)#", keys), set(re.findall(r"(\w+)#", columns)))
        for columns, keys in exchanges
    ]


@pytest.fixture
def checkpointed_shuffles(spark, monkeypatch):
    """Return a list that accumulates the `get_shuffles` results for every checkpointed DataFrame."""

    def record_and_checkpoint(df):
        shuffles.extend(get_shuffles(df))
        return original_checkpoint(df)

    shuffles = []
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", record_and_checkpoint)
    return shuffles


def count_column_shuffles(shuffles, column):
    return sum(column in columns for _, columns in shuffles)


def crosswalk_lines(*lines):
    """Build synthetic crosswalk rows, numbered in input order and defaulting to a single tract."""
    defaults = {
        "src_file": "a.csv",
        "county": "01001",
        "tract": "0001.00",
        "state": "01",
        "stab": "AL",
    }
    return [
        defaults | {"line_no": line_no, "placename": "Town"} | line
        for line_no, line in enumerate(lines)
    ]


def block(number):
    return number and f"01001000100{number}"


def block_values(*rows):
    return [
        {"block_2020": block(number), VALUE: value, GROWTH: 0.5}
        for number, value in rows
    ]


@pytest.mark.parametrize("on_one_spot", [0, 3000])
def test_points_and_edges_are_shuffled_once_with_only_required_columns(
    spark, on_one_spot
):
    y_expr = f"if(id < {on_one_spot}, 1D, id / 1000)"
    df = spark.range(5000).selectExpr(
        "id AS point", "if(id % 7 = 0, NULL, 0.5D) AS x", f"{y_expr} AS y"
    )
    shuffles = get_shuffles(
        locate(
            df,
            layer(spark, "id", {"a": [[box(0, 0, 1, 10)]]}),
            "x",
            "y",
            max_points=500,
        )
    )
    non_key_columns = [columns - set(keys) for keys, columns in shuffles]
    assert non_key_columns == [{"point", "x", "y"}, {"id", "x1", "y1", "x2", "y2"}]


def test_located_blocks_are_aggregated_without_coordinates(spark, sample):
    shuffles = get_shuffles(overlays.locate_blocks(spark, sample.path))
    assert len(shuffles) == 3
    assert count_column_shuffles(shuffles, "intptlon") == 1


def test_locate_blocks_handles_missing_and_duplicate_rows(spark, tables):
    points = [
        ("1001", "00001", 0.5, 0.5),
        ("1001", "00003", 2.5, 0.5),
        ("1002", "00002", 1.0, 1.0),
        ("1003", "00001", None, 0.5),
        ("1004", None, 0.5, 0.5),
        ("1005", "99999", math.nan, 0.5),
        ("1006", "00003", 2.1, 0.5),
        ("1007", "00003", 2.7, 0.5),
        (None, "00001", 0.5, 0.5),
    ]
    # Two places share a shape and one is duplicated. The third has two shapes; the even-odd rule excludes the overlap.
    shapes = [(key, [[box(0, 0, 1, 1)]]) for key in ("0100001", "0100002", "0100002")]
    shapes += [
        ("0100003", [[box(2, 0, 3, 1)]]),
        ("0100003", [[box(2.5, 0, 4, 1)]]),
        ("0100004", []),
        ("0100005", None),
    ]
    data = tables(
        block_crosswalk=crosswalk_lines(
            *(dict(zip(["block", "place", "intptlon", "intptlat"], p)) for p in points)
        ),
        place_shapes=[
            {"geoid": key, "stusps": "AL", "geometry": geometry(shape)}
            for key, shape in shapes
        ],
    )
    assert sorted(map(tuple, overlays.locate_blocks(spark, data.path).collect())) == [
        (block(1001), "0100001", "0100001", 3, True),
        (block(1002), "0100002", "0100001", 3, True),
        (block(1003), "0100001", None, 0, None),
        (block(1004), None, "0100001", 3, None),
        (block(1005), "0199999", None, 0, True),
        (block(1006), "0100003", "0100003", 1, True),
        (block(1007), "0100003", None, 0, False),
    ]


def test_corrections_shuffle_large_tables_once(
    spark, sample, many_tasks, checkpointed_shuffles
):
    revisions.revised_place_medians(Study(spark, sample.path))
    assert count_column_shuffles(checkpointed_shuffles, "line_no") == 1
    assert count_column_shuffles(checkpointed_shuffles, "pop20") == 0
    assert not [
        keys
        for keys, columns in checkpointed_shuffles
        if "place_2020_id" in keys and "block_2020" in columns
    ]
    full_table_shuffles = [
        shuffle
        for shuffle in checkpointed_shuffles
        if not shuffle[1] & {"revision_id", "revised"}
    ]
    assert count_column_shuffles(full_table_shuffles, VALUE) == 1


@pytest.mark.parametrize("few_places", [0, 1000])
def test_corrections_handle_missing_and_duplicate_rows(
    spark, tables, monkeypatch, few_places
):
    monkeypatch.setattr(revisions, "MAX_FILTER_KEYS", few_places)
    places = [
        (1001, 1),
        (1001, 2),
        (1002, 1),
        (1003, 1),
        (2001, 2),
        (3001, 3),
        (4001, 4),
        (5001, 5),
        (6001, 6),
    ]
    lines = [
        {"block": "7001", "place": "00007", "placename": None},
        {"block": "7001", "place": "00001"},
        {},
    ]
    lines += [
        {"block": str(number), "place": f"{place:05}"} for number, place in places
    ]
    values = [
        (1001, 10),
        (1001, 10),
        (1002, 20),
        (1002, 20),
        (1003, None),
        (2001, 30),
        (4001, 40),
        (5001, 50),
    ]
    # Corrections as (block, revision day, value, withdrawn); each is delivered twice.
    feed = [
        (1001, 2, 100, False),
        (1001, 1, 5, True),
        (1003, 1, 60, False),
        (2001, 1, 7, True),
        (3001, 1, 70, False),
    ]
    feed += [
        (4001, 1, 8, None),
        (6001, 1, math.nan, False),
        (7001, 1, 9, False),
        (8001, 1, 9, False),
    ]
    feed += [(None, 1, 9, False)]
    corrections = [
        {
            "revision_id": n,
            "block_2020": block(number),
            "revised_at": make_timestamp(day),
            VALUE: value,
            "withdrawn": withdrawn,
        }
        for n, (number, day, value, withdrawn) in enumerate(feed)
    ]
    data = tables(
        block_crosswalk=crosswalk_lines(*lines),
        block_values=block_values(*values, (7001, 1), (None, 1)),
        block_revisions=corrections * 2,
    )
    medians_df = revisions.revised_place_medians(Study(spark, data.path)).select(
        "place_2020_id", "avm_2023", GROWTH
    )
    assert sorted(map(tuple, medians_df.collect())) == [
        ("0100001", 40, 0.5),
        ("0100002", None, None),
        ("0100003", 70, None),
        ("0100004", None, None),
        ("0100006", None, None),
    ]
    assert sorted(
        map(tuple, revisions.refresh_changed_places(spark, data.path).collect())
    ) == [
        ("0100001", 15, 40, "updated"),
        ("0100002", 30, None, "removed"),
        ("0100003", None, 70, "added"),
        ("0100004", 40, None, "removed"),
    ]


def test_empty_revision_feed_changes_no_places(spark, tables):
    lines = crosswalk_lines({"block": "1001", "place": "00001"})
    data = tables(block_crosswalk=lines, block_values=block_values((1001, 10)))
    assert revisions.refresh_changed_places(spark, data.path).isEmpty()


def make_single_tract_places(tracts, blocks_per_tract):
    """Build crosswalk rows and block values with one place per tract."""
    ids = [
        (tract, 1000 + number) for tract in tracts for number in range(blocks_per_tract)
    ]
    lines = [
        {"tract": f"{tract:04}.00", "block": str(number), "place": f"{tract:05}"}
        for tract, number in ids
    ]
    return lines, [
        {"block_2020": f"01001{tract:04}00{number}", VALUE: tract + number}
        for tract, number in ids
    ]


@pytest.fixture
def small_tasks(monkeypatch, many_tasks):
    monkeypatch.setattr(Colocation, "of", partial(Colocation.of, max_rows=200))


def count_rows_per_partition(df):
    return Counter(df.select(F.spark_partition_id()).collect())


def test_block_join_colocates_each_tract_in_one_partition(
    spark, tables, many_tasks, checkpointed_shuffles
):
    lines, values = make_single_tract_places(range(40), 50)
    matched_df = Study(
        spark, tables(block_crosswalk=crosswalk_lines(*lines), block_values=values).path
    ).matched
    assert matched_df.count() == 2000
    assert (
        matched_df.select("place_2020_id", F.spark_partition_id()).distinct().count()
        == 40
    )
    assert len(checkpointed_shuffles) == 2


def test_block_join_scales_partition_count_with_input_size(spark, tables, small_tasks):
    lines, values = make_single_tract_places(range(1000), 5)
    matched_df = Study(
        spark, tables(block_crosswalk=crosswalk_lines(*lines), block_values=values).path
    ).matched
    assert max(count_rows_per_partition(matched_df).values()) < 250


def test_block_join_splits_skewed_tract_across_partitions(spark, tables, small_tasks):
    (lines, values), (hot_lines, hot_values) = make_single_tract_places(
        range(100), 5
    ), make_single_tract_places([100], 2000)
    data = tables(
        block_crosswalk=crosswalk_lines(*lines, *hot_lines),
        block_values=values + hot_values,
    )
    study = Study(spark, data.path)
    assert max(count_rows_per_partition(study.matched).values()) < 500
    assert_same_rows(study.place_values, data.expected("place_home_values"))


@pytest.mark.parametrize("copies", [2, 300])
def test_block_join_handles_missing_malformed_and_duplicate_keys(
    spark, tables, small_tasks, copies
):
    lines = [
        {"block": "1001", "place": "00001"},
        {"county": "0100", "tract": "1000.1", "block": "001001", "place": "00002"},
        {"block": "1002", "place": None},
        {"block": "1002", "place": "00001"},
        {"county": "7", "tract": "", "block": "", "place": "00003"},
        {"county": "", "tract": ".", "block": "", "place": "00004"},
        {"block": None, "place": "00005"},
    ]
    values = block_values((1001, 10), (1001, None), (1002, 20), (1003, 30), (None, 40))
    values += [{"block_2020": "7", VALUE: 50}, {"block_2020": "", VALUE: 60}]
    data = tables(
        block_crosswalk=crosswalk_lines(*lines * copies), block_values=values * copies
    )
    matched_df = Study(spark, data.path).matched
    assert matched_df.columns == [VALUE, GROWTH, "place_2020_id", "placename", "stab"]
    expected = [("0100001", 10), ("0100001", None), ("0100003", 50), ("0100004", 60)]
    assert Counter(
        map(tuple, matched_df.select("place_2020_id", VALUE).collect())
    ) == dict.fromkeys(expected, copies)


def test_block_join_returns_no_rows_for_empty_tables(spark, tables):
    assert Study(spark, tables().path).matched.isEmpty()


@pytest.mark.parametrize("huge_tract", [0, 1000])
def test_corrected_block_join_is_partitioned_by_tract(
    spark, tables, small_tasks, checkpointed_shuffles, huge_tract
):
    lines, values = make_single_tract_places(range(50), 5)
    hot_lines, hot_values = make_single_tract_places([50], huge_tract)
    corrections = [
        row
        | {
            "revision_id": n,
            "revised_at": make_timestamp(1),
            VALUE: 5000 + n,
            "withdrawn": n % 3 == 0,
        }
        for n, row in enumerate((values + hot_values)[::7])
    ]
    data = tables(
        block_crosswalk=crosswalk_lines(*lines, *hot_lines),
        block_values=values + hot_values,
        block_revisions=corrections,
    )
    assert_same_rows(
        revisions.refresh_changed_places(spark, data.path),
        data.expected("refresh_changed_places"),
    )
    shuffle_key_counts = Counter(
        keys[0] for keys, columns in checkpointed_shuffles if "line_no" in columns
    )
    assert shuffle_key_counts == Counter(
        {TASK_COLUMN: 2, "block_2020": 2 if huge_tract else 0}
    )
