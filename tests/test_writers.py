"""Writer tests covering round trips, byte-level file formats and interrupted writes."""

import csv
import json
import struct
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from homeground.folders import Folder
from homeground.functions.geometry import GEOMETRY_TYPE
from homeground.plans import exports
from homeground.sinks.csv import write_csv, write_quoted_csv
from homeground.sinks.files import write_files
from homeground.sinks.geojson import write_geojson
from homeground.sinks.geoparquet import write_geoparquet
from homeground.sinks.keyed_table import KeyedTable
from homeground.sinks.output import Output
from homeground.sinks.shapefiles import shorten_column_names, write_shapefiles
from homeground.sources.stored import read_csv, read_geoparquet
from homeground.sources.tables import read_downloads
from tests import brute_force as brute
from tests.brute_force import box
from tests.support import (
    assert_same_rows,
    collect_by_key,
    close,
    create_df,
    geometry,
    layer,
    polygons,
    collect_rows,
)

EDGE_CASE_SCHEMA = "id string, name string, amount double, count bigint"
EDGE_CASE_ROWS = [
    ("007", 'Cañon "Old", CO & more ', 12000000.0, -666666666),
    ("008", " two\nlines\\", 0.1 + 0.2, 0),
    ("009", "", 1e-9, None),
    ("010", None, None, 2**62),
]


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "some place"))


def read_csv_text(folder):
    return "".join(
        path.read_text("utf-8") for path in sorted(Path(folder.path).glob("*.csv"))
    )


@pytest.mark.parametrize("write", [write_csv, write_quoted_csv])
def test_csv_round_trips_with_multiple_partitions(spark, folder, write):
    write(create_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA).repartition(3), folder)
    assert sorted(read_csv(folder, EDGE_CASE_SCHEMA).collect()) == EDGE_CASE_ROWS


def test_quoted_csv_quotes_text_only(spark, folder):
    write_quoted_csv(
        create_df(spark, EDGE_CASE_ROWS[::3], EDGE_CASE_SCHEMA).coalesce(1), folder
    )
    lines = [
        '"id","name","amount","count"',
        '"007","Cañon ""Old"", CO & more ",12000000,-666666666',
        f'"010",,,{2**62}',
    ]
    assert read_csv_text(folder).splitlines() == lines


def test_geoparquet_is_sorted_and_partitioned_with_crs_metadata(spark, folder):
    shapes = [[[box(0, 0, 4, 4), box(1, 1, 2, 2)], [box(5, 5, 6, 6)[:-1]]], [], None]
    rows = [
        (state, n, geometry(shapes[n % 3], 4326))
        for state in ("01", "a/b", None)
        for n in range(9, 0, -1)
    ]
    write_geoparquet(
        create_df(spark, rows, f"state string, n int, geometry {GEOMETRY_TYPE}"),
        folder,
        ["n"],
        "state",
    )
    expected = [dict(zip(("state", "n", "geometry"), row)) for row in rows]
    assert_same_rows(
        read_geoparquet(folder, "state string, n int").select("state", "n", "geometry"),
        expected,
    )

    files = sorted(Path(folder.path).glob("state=01/*.parquet"))
    stored = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert [row["n"] for row in stored] == list(range(1, 10)) and stored[0][
        "geometry"
    ] == struct.pack("<BII", 1, 6, 0)
    geo_metadata = json.loads(pq.read_metadata(files[0]).metadata[b"geo"])["columns"][
        "geometry"
    ]
    assert (geo_metadata["encoding"], geo_metadata["crs"]["id"]) == (
        "WKB",
        {"authority": "EPSG", "code": 4326},
    )


def test_shortened_column_names_are_unique():
    names = shorten_column_names(
        ["avm_income_ratio", "avm_income_ratio_category", "AVM_INCO_1", "id"]
    )
    assert list(names.values()) == ["avm_income", "avm_inco_1", "AVM_INCO_2", "id"]


def test_geojson_export(spark, world, tmp_path):
    expected = collect_by_key(world.expected("place_affordability"), "place_2020_id")
    shapes = {row["geoid"]: polygons(row) for row in world.rows("place_shapes")}
    exports.export_geojson(spark, world.path, str(tmp_path))
    result = collect_by_key(
        exports.export_geojson(spark, world.path, str(tmp_path)), "place_2020_id"
    )
    files = Path(Output.at(spark, str(tmp_path)).current("places_geojson").path).glob(
        "*.geojson"
    )
    features = [
        feature
        for file in files
        for feature in json.loads(file.read_bytes())["features"]
    ]
    assert (
        collect_by_key([feature["properties"] for feature in features], "place_2020_id")
        == expected
    )
    for feature in features:
        key = feature["properties"]["place_2020_id"]
        shape = feature["geometry"]["coordinates"]
        assert (
            json.loads(result[key]["feature"]) == feature
            and result[key]["place_name"] == expected[key]["place_name"]
        )
        assert (
            brute.is_valid(shape)
            and brute.compute_mismatch_area(shape, [shapes[key]], bool) < 1e-11
        )
        assert close(
            result[key]["area"], sum(map(brute.signed_area, brute.get_rings(shape)))
        )


def test_shapefile_export(spark, world, tmp_path):
    def to_dbf_value(value):
        return value.rstrip(" ") or None if isinstance(value, str) else value

    expected = [
        {name: to_dbf_value(value) for name, value in row.items()}
        for row in world.expected("place_affordability")
    ]
    areas = {
        row["geoid"]: brute.area(polygons(row)) for row in world.rows("place_shapes")
    }
    result = collect_by_key(
        exports.export_shapefile_zip(spark, world.path, str(tmp_path)), "place_2020_id"
    )
    assert len(result) == len(expected) and all(
        close(row["area"], areas[key]) for key, row in result.items()
    )
    export_dir = Output.at(spark, str(tmp_path)).current("places_shapefile")
    assert_same_rows(
        exports.read_shapefile_export(export_dir).drop("geometry", "archive"), expected
    )
    column_mapping = csv.DictReader(
        (Path(export_dir.path) / "column_names.csv").read_text().splitlines()
    )
    assert [row["column_name"] for row in column_mapping] == list(expected[0])


def test_files_from_failed_task_attempts_are_not_committed(spark, folder):
    def encode(_tables, stem):
        attempt = TaskContext.get().attemptNumber()
        yield f"{stem}-{attempt}.txt", f"attempt {attempt}".encode()
        if attempt == 0:
            raise OSError("the executor is lost here")

    write_files(spark.range(6, numPartitions=3), folder, encode)
    assert [row.content for row in read_downloads(spark, folder.path).collect()] == [
        b"attempt 1"
    ] * 3


def test_interrupted_publish_keeps_previous_version_current(spark, folder):
    def write_and_interrupt(df, version_dir):
        df.write.parquet(version_dir.path)
        raise KeyboardInterrupt

    output = Output(folder)
    first_version = output.publish("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt):
        output.publish("numbers", spark.range(2), write_and_interrupt)
    assert output.current("numbers") == first_version
    assert (
        output.table("numbers", spark.range(3)).count() == 3
        and len(output.versions("numbers")) == 2
    )
    with pytest.raises(FileNotFoundError):
        output.current("letters")


def test_keyed_table_upsert_keeps_latest_change_per_key_in_every_partition(
    spark, folder
):
    table = KeyedTable(
        Output(folder),
        "things",
        "key string, version int",
        ["key"],
        ["version"],
        "ascii(key) % 2",
    )
    table.initialise(
        lambda: create_df(
            spark, [("a",), ("a",), ("b",), ("c",), ("c",), (None,)], "key string"
        )
    )
    batches = [
        [("a", 2, False), ("a", 1, True)],
        [("b", 5, True)],
        [("d", 1, False)],
        [("b", 4, False), ("a", 3, False)],
    ]
    for batch in [*batches, *batches[:2]]:
        table.upsert(
            create_df(spark, batch, "key string, version int, deleted boolean")
        )
    assert sorted(table.read().collect(), key=str) == [
        ("a", 3),
        ("c", None),
        ("c", None),
        ("d", 1),
        (None, None),
    ]
    assert len(table.output.attempts("things_changes")) == len(batches)
    reopened = KeyedTable(
        Output(folder), "things", "key string, version int", ["key"], ["version"]
    )
    assert (
        reopened.read(near=create_df(spark, [("e",)], "key string"))
        .select("key")
        .distinct()
        .count()
        == 2
    )


def test_shapefile_truncation_report_contains_full_text(spark, folder):
    write_shapefiles(
        layer(spark, "name", {"short": None, "é" * 200: None}).coalesce(1), folder
    )
    (report,) = (name for name in folder.names() if name.endswith(".cut_cells.csv"))
    assert folder.read(report).decode().split() == [
        "record_no,column_name,text",
        "2,name," + "é" * 200,
    ]


def test_encoder_receives_large_partition_in_small_batches(spark, folder):
    def encode(tables, stem):
        for table in tables:
            yield f"{stem}.txt", f"{len(table)} {table.nbytes}\n".encode()

    write_files(
        spark.range(15_000, numPartitions=1).selectExpr("rpad(id, 10000, 'x')"),
        folder,
        encode,
    )
    files = sorted(Path(folder.path).glob("*.txt"))
    row_counts, sizes = zip(
        *(
            map(int, line.split())
            for file in files
            for line in file.read_text().splitlines()
        )
    )
    assert [file.name for file in files] == [
        "part-000000-0000.txt",
        "part-000000-0001.txt",
    ]
    assert sum(row_counts) == 15_000 and max(sizes) < 4 << 20


@pytest.fixture
def long_layer(spark):
    """Return a single-partition DataFrame of several megabytes, with the longest name in the last row."""
    ring = "transform(sequence(0, 400), k -> array(id + cos(k % 400 * pi() / 200), sin(k % 400 * pi() / 200)))"
    return spark.range(900, numPartitions=1).selectExpr(
        "id",
        "string(id DIV 600) AS state",
        "repeat('x', if(id = 899, 300, 1)) AS name",
        f"struct(4326 AS srid, array(array({ring})) AS polygons) AS geometry",
    )


def test_geoparquet_is_written_one_row_group_at_a_time(folder, long_layer):
    write_geoparquet(long_layer, folder)
    (file,) = map(pq.ParquetFile, Path(folder.path).glob("*.parquet"))
    assert file.num_row_groups > 1 and file.read()["id"].to_pylist() == list(range(900))
    assert_same_rows(
        read_geoparquet(folder, "id bigint, state string, name string"),
        collect_rows(long_layer),
    )


def test_partitioned_geoparquet_preserves_rows_across_row_groups(
    folder, long_layer, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    write_geoparquet(long_layer, folder, ["id"], "state")
    files = map(pq.ParquetFile, sorted(Path(folder.path).glob("state=*/*.parquet")))
    assert [file.read()["id"].to_pylist() for file in files] == [
        list(range(600)),
        list(range(600, 900)),
    ]


def test_geojson_written_in_batches_is_one_feature_collection(folder, long_layer):
    write_geojson(long_layer, folder)
    (file,) = Path(folder.path).glob("*.geojson")
    assert [
        feature["properties"]["id"]
        for feature in json.loads(file.read_bytes())["features"]
    ] == list(range(900))


def test_shapefile_headers_cover_all_batches(folder, long_layer):
    write_shapefiles(long_layer, folder)
    with zipfile.ZipFile(*Path(folder.path).glob("*.zip")) as archive:
        shp, shx, dbf = (
            archive.read(f"part-000000-0000.{suffix}")
            for suffix in ("shp", "shx", "dbf")
        )
    assert struct.unpack_from("<4d", shp, 36) == (-1, -1, 900, 1)
    record_numbers = [
        struct.unpack_from(">i", shp, 2 * offset)[0]
        for offset, _ in struct.iter_unpack(">ii", shx[100:])
    ]
    assert record_numbers == list(range(1, 901))
    assert struct.unpack_from("<IHH", dbf, 4) == (900, 129, 274)
    records = (
        f" {n:18}{n // 600}{'x' * (254 if n == 899 else 1):254}" for n in range(900)
    )
    assert dbf[129:] == "".join(records).encode() + b"\x1a"
    report = folder.read("part-000000-0000.cut_cells.csv")
    assert report.decode().split() == [
        "record_no,column_name,text",
        "900,name," + "x" * 300,
    ]
