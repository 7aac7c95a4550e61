"""Tests for streaming jobs with out-of-order input, multiple batches and batch replay."""

import datetime
import io
import json
import math
import random
import zipfile
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from homeground.plans import revisions as batch
from homeground.sinks.keyed_table import KeyedTable
from homeground.sinks.output import Output
from homeground.streaming import downloads, revisions
from tests.brute_force import box, ring
from tests.plain_formats import block_lines, wkb
from tests.support import (
    assert_same_rows,
    collect_by_key,
    geometry,
    make_timestamp,
    collect_rows,
    write_tables,
)
from tests.test_readers import change


@pytest.fixture
def deliver(spark, sample, tables, tmp_path):
    """Run a job after each of two overlapping input batches, deleting the first run's commits to force a replay."""

    def run_with_replay(job, source_table, *static_tables):
        rows = sample.table(source_table)
        rows = rows.take(random.Random(7).sample(range(len(rows)), len(rows)))
        dataset = tables(
            **{name: sample.table(name) for name in static_tables},
            **{source_table: rows[: len(rows) // 2 + 2]},
        )
        job(spark, dataset.path, str(tmp_path / "out"))
        for commit_file in (tmp_path / "out").glob("stream_progress/*/commits/*"):
            commit_file.unlink()
        tables(**{source_table: rows[len(rows) // 2 :]})
        return job(spark, dataset.path, str(tmp_path / "out"))

    return run_with_replay


@pytest.mark.parametrize(
    ("job", "inputs", "definition"),
    [
        (
            downloads.stream_survey_estimates,
            ["survey_responses"],
            "current_survey_estimates",
        ),
        (
            revisions.stream_tract_values,
            ["block_revisions", "block_values"],
            "revised_tract_values",
        ),
        (revisions.stream_revision_activity, ["block_revisions"], "revision_activity"),
        (
            revisions.stream_value_alerts,
            ["block_revisions", "block_values"],
            "value_alerts",
        ),
        (
            batch.merge_block_revisions,
            ["block_revisions", "block_values"],
            "merge_block_revisions",
        ),
        (
            batch.refresh_changed_places,
            ["block_revisions", "block_values", "block_crosswalk"],
            "refresh_changed_places",
        ),
    ],
)
def test_final_table_matches_its_sql_definition(
    sample, settings, deliver, job, inputs, definition
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert_same_rows(deliver(job, *inputs), sample.expected(definition))


def test_keeps_latest_survey_estimate_regardless_of_arrival_order(
    spark, tables, tmp_path
):
    def make_response(response_id, day, *records, table_code="B19013"):
        rows = [
            [f"310M700US{metro}", "Metro", estimate, "1"] for metro, estimate in records
        ]
        payload = json.dumps(
            [["GEO_ID", "NAME", f"{table_code}_001E", f"{table_code}_001M"], *rows]
        )
        return {
            "response_id": response_id,
            "table_code": table_code,
            "fetched_at": make_timestamp(day),
            "payload": payload,
        }

    first_batch = [
        make_response(
            5,
            2,
            ("10000", "1"),
            ("20000", "2"),
            ("30000", "3"),
            ("40000", "4"),
            ("40000", "-666666666"),
        )
    ]
    second_batch = [
        make_response(9, 1, ("10000", "99")),
        make_response(6, 2, ("20000", "22")),
        make_response(1, 3, ("30000", None)),
        make_response(7, 4, ("10000", "98"), table_code="B01003"),
        make_response(8, 4) | {"payload": "<html>"},
    ]
    for input_batch in (first_batch, second_batch):
        result = downloads.stream_survey_estimates(
            spark, tables(survey_responses=input_batch).path, str(tmp_path / "out")
        )
    assert sorted(result.collect()) == [
        ("B19013", "10000", 1, 5),
        ("B19013", "20000", 22, 6),
        ("B19013", "30000", None, 1),
        ("B19013", "40000", -666666666, 5),
    ]


def test_late_revision_does_not_overwrite_newer_revision_or_withdrawal(
    spark, tables, tmp_path
):
    def make_block_row(block, value):
        return {
            "block_2020": block,
            "p50_avm_202312": value,
            "avg_annual_hpa_2012_2024": 0.5,
        }

    def make_revision(revision_id, day, block, value, withdrawn=False):
        timestamps = {
            "revised_at": make_timestamp(day),
            "received_at": make_timestamp(9),
        }
        return (
            make_block_row(block, value)
            | timestamps
            | {"revision_id": revision_id, "withdrawn": withdrawn}
        )

    base_rows = [
        ("twice", 1.0),
        ("twice", 2.0),
        ("gone", 3.0),
        ("same", 4.0),
        ("same", 4.0),
        (None, math.nan),
    ]
    tables(block_values=[make_block_row(*row) for row in base_rows])
    first_batch = [
        make_revision(1, 2, "twice", 10.0),
        make_revision(2, 2, "twice", None),
        make_revision(3, 2, "gone", 1.0, True),
    ]
    second_batch = [
        make_revision(4, 1, "twice", 40.0),
        make_revision(5, 1, "gone", 50.0),
        make_revision(6, 1, "same ", 60.0),
    ]
    for input_batch in (
        first_batch,
        [*second_batch, first_batch[0], make_revision(7, 3, None, 70.0)],
    ):
        result = batch.merge_block_revisions(
            spark, tables(block_revisions=input_batch).path, str(tmp_path / "out")
        )
    assert Counter(map(tuple, result.collect())) == {
        ("twice", None, 0.5, 2): 1,
        ("same", 4.0, 0.5, None): 2,
        ("same ", 60.0, 0.5, 6): 1,
        (None, None, 0.5, None): 1,
    }


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="block_revisions"):
        revisions.stream_revision_activity(spark, str(tmp_path))


def test_refresh_changed_places_is_idempotent(spark, sample, tmp_path):
    first_run, second_run = (
        collect_rows(batch.refresh_changed_places(spark, sample.path, str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)
    assert (
        len(Output.at(spark, str(tmp_path)).attempts("revised_place_values_changes"))
        == 1
    )


def test_each_archive_is_loaded_exactly_once(spark, sample, deliver, tmp_path):
    ingest_log = collect_by_key(
        deliver(downloads.stream_archive_ingest, "raw_files"), "file_path"
    )
    expected_rows = list(block_lines(sample.rows("raw_files")))
    assert_same_rows(
        downloads.read_ingested_blocks(spark, str(tmp_path / "out")), expected_rows
    )
    loaded_counts = Counter(row["file_path"] for row in expected_rows)
    non_null_counts = Counter(
        row["file_path"] for row in expected_rows if row["p50_avm_202312"] is not None
    )
    archives = {
        row["file_path"]: io.BytesIO(row["content"])
        for row in sample.rows("raw_files")
        if row["file_path"].endswith(".zip")
    }
    assert set(ingest_log) == set(archives)
    for path, content in archives.items():
        expected = [path, "unreadable", 0, 0, 0]
        if zipfile.is_zipfile(content):
            archive = zipfile.ZipFile(content)
            members = (
                archive.read(name)
                for name in archive.namelist()
                if name.startswith("datablock_")
            )
            data_line_count = sum(
                bool(line) for member in members for line in member.splitlines()[1:]
            )
            expected = [
                path,
                "loaded",
                loaded_counts[path],
                non_null_counts[path],
                data_line_count - loaded_counts[path],
            ]
        assert list(ingest_log[path].values()) == expected


def test_metro_reassignment(spark, sample, deliver, tmp_path):
    changes_df = spark.read.parquet(f"{sample.path}/place_revisions.parquet")
    valid_changes = sorted(
        collect_rows(batch.validate_changes(changes_df).filter("reason IS NULL")),
        key=lambda row: (row["revised_at"], row["change_id"]),
    )
    latest_changes = {row["geoid"]: row for row in valid_changes}
    revised_dataset = write_tables(
        tmp_path / "redrawn",
        place_shapes=list(latest_changes.values()),
        cbsa_shapes=sample.table("cbsa_shapes"),
    )
    old, new = (
        collect_by_key(dataset.expected("place_metro_assignment"), "place_2020_id")
        for dataset in (sample, revised_dataset)
    )
    expected = []
    for place_id, change in latest_changes.items():
        old_cbsa_id, new_cbsa_id = (
            assignments.get(place_id, {}).get("cbsa_2020_id")
            for assignments in (old, new)
        )
        overlap = {
            "intersection_area": new.get(place_id, {}).get("intersection_area"),
            "moved": old_cbsa_id != new_cbsa_id,
        }
        expected.append(
            {
                "place_2020_id": place_id,
                "change_id": change["change_id"],
                "old_cbsa_id": old_cbsa_id,
                "new_cbsa_id": new_cbsa_id,
                **overlap,
            }
        )
    assert_same_rows(
        deliver(
            revisions.stream_metro_assignment,
            "place_revisions",
            "place_shapes",
            "cbsa_shapes",
        ),
        expected,
    )


def test_assigns_metro_to_geometry_with_out_of_range_coordinates(spark, tables):
    metros = [
        {"geoid": key, "name": key, "geometry": geometry([[box(x, 0, x + 1, 1)]])}
        for x, key in enumerate("ab")
    ]
    triangle = ring((0.5, 0), (5000.5, 0), (5000.5, 2500))
    dataset = tables(
        cbsa_shapes=metros, place_revisions=[change(1, "far", wkb([[triangle]]), 4326)]
    )
    (assignment,) = revisions.stream_metro_assignment(spark, dataset.path).collect()
    assert assignment == ("far", 1, None, "b", pytest.approx(0.5), True)


@pytest.mark.parametrize(
    ("job", "last_rows"),
    [
        (
            revisions.stream_revision_activity,
            [(datetime.date(2024, 6, 5), "05", 2, 1, 1, 90_000)],
        ),
        (
            revisions.stream_value_alerts,
            [(10, "050010001000001", 301.0, 100.0, "high")],
        ),
        (revisions.stream_tract_values, [("05001000100", 2, 200.0, None)]),
    ],
    ids=["activity", "alerts", "tracts"],
)
def test_rows_read_per_batch_stay_constant_as_history_grows(
    spark, tables, tmp_path, monkeypatch, job, last_rows
):
    """Each daily batch contains revisions for a new county and duplicates of the previous day's revisions."""

    def make_revisions(day):
        base_fields = {
            "revised_at": make_timestamp(day),
            "received_at": make_timestamp(day + 1),
            "withdrawn": False,
        }
        late_withdrawal = {
            "received_at": make_timestamp(day + 1, hour=1),
            "withdrawn": True,
        }
        return [
            base_fields
            | {
                "revision_id": 2 * day,
                "block_2020": f"{day:02}0010001000001",
                "p50_avm_202312": 301.0,
            },
            base_fields
            | late_withdrawal
            | {"revision_id": 2 * day + 1, "block_2020": f"{day:02}0010001000002"},
        ]

    def read_and_count_rows(table, dataset, schema, partitions=None):
        df = original_read(table, dataset, schema, partitions)
        if partitions is not None:
            rows_read_per_batch[-1] += sum(
                pq.read_metadata(path).num_rows for path in df.inputFiles()
            )
        return df

    original_read = KeyedTable._read
    rows_read_per_batch = []
    days = range(1, 6)
    monkeypatch.setattr(KeyedTable, "_read", read_and_count_rows)
    monkeypatch.setattr(batch, "BLOCKS_PER_PARTITION", Fraction(1, 100))
    blocks = [f"{day:02}001000100000{n}" for day in days for n in (1, 2, 3)]
    tables(
        block_values=[
            {"block_2020": block, "p50_avm_202312": 100.0} for block in blocks
        ]
    )
    for day in days:
        rows_read_per_batch.append(0)
        input_dataset = tables(
            block_revisions=make_revisions(day) + make_revisions(max(day - 1, 1))
        )
        result = job(spark, input_dataset.path, str(tmp_path / "out"))
    assert len(set(rows_read_per_batch[1:])) == 1 and rows_read_per_batch[-1] > 0
    assert sorted(result.collect())[len(days) - 1 :] == last_rows
