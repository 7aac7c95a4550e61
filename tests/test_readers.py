"""Tests for the file readers, using Python's built-in parsers as a reference and hand-built binary inputs.

All corrupt files and malformed lines in this module are synthetic.
"""

import json
import re
import statistics
import struct
from collections import defaultdict

import pytest

from homeground.functions.geometry import polygon_area
from homeground.plans import downloads, revisions, survey, value_statistics
from homeground.sinks.output import Output
from homeground.sources.crosswalk_files import parse_crosswalk_files
from tests import brute_force as brute
from tests.brute_force import box, ring
from tests.plain_formats import (
    BLOCK_COLUMNS,
    block_lines,
    crosswalk_lines,
    geojson_features,
    build_shapefile,
    iter_valid_archives,
    wkb,
    build_zip,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    make_timestamp,
    polygons,
    collect_rows,
)

FILES_SCHEMA = "file_path string, content binary"


def make_file_rows(contents):
    return [
        {"file_path": path, "modified_at": make_timestamp(1), "content": content}
        for path, content in contents.items()
    ]


def quarantined(spark, output_dir, name, *columns):
    df = spark.read.parquet(
        (Output.at(spark, str(output_dir)).current(name) / "quarantined=true").path
    )
    assert df.filter("reason IS NULL").isEmpty()
    return set(df.select(*columns).collect())


def test_reads_sample_block_archives(spark, sample):
    assert_same_rows(
        downloads.read_block_archives(spark, sample.path),
        list(block_lines(sample.rows("raw_files"))),
    )


def test_reads_sample_crosswalk_files(spark, sample):
    assert_same_rows(
        downloads.read_crosswalk_files(spark, sample.path),
        list(crosswalk_lines(sample.rows("raw_files"))),
    )


def test_crosswalk_line_edge_cases(spark, tables):
    lines = ["1,2,3,4,5,6,7,8,9"] * 3 + [
        ",,,,,,,,",
        '#1, 2 ,"",NA,null,\\N,"a,""b""\\",1.5,1e-2',
        "",
        "1,2,3,4,5,6,7,8",
    ]
    lines += [
        "1,2,3,4,5,6,7,8,9,",
        '1,2,3,4,5,6,"cut, off',
        '1,2,3,4,5,6,a"b,99999999999,NaN\r',
    ]
    files = make_file_rows(
        {"a/xwalk2022": "\n".join(lines).encode(), "a/xwalk2022_empty.csv": b""}
    )
    assert_same_rows(
        downloads.read_crosswalk_files(spark, tables(raw_files=files).path),
        list(crosswalk_lines(files)),
    )


def test_block_archive_edge_cases(spark, tables, tmp_path):
    header = ",".join(BLOCK_COLUMNS)
    edge_case_csv = (
        '\N{BOM}"avg_annual_hpa_2012_2024",use,block_2020,p50_avm_202312\r\n'
    )
    edge_case_csv += 'NA,"a, b",007,1e3\r\n\r\ntotal\r\n.5,,,NaN'
    large_csv = "\n".join([header, *(f"{n:015},{n},0.25" for n in range(60_000)), ""])
    valid = {
        "a.zip": build_zip(
            {
                "datablock_1.csv": edge_case_csv,
                "datablock_2.csv": "block_2020\n1\n",
                "notes.csv": large_csv[:200],
            }
        )
    }
    valid |= {
        "long.zip": build_zip({"datablock_3.csv": large_csv}),
        "empty.zip": build_zip({}),
        "other.txt": valid["a.zip"],
    }
    bad_crc = build_zip(
        {"datablock_1.csv": edge_case_csv, "datablock_2.csv": f"{header}\n1,2,3"}
    ).replace(b"1,2,3", b"1,2,4")
    data = tables(
        raw_files=make_file_rows(
            valid | {"cut.zip": valid["a.zip"][:-30], "flipped.zip": bad_crc}
        )
    )
    assert_same_rows(
        downloads.read_block_archives(spark, data.path, str(tmp_path)),
        list(block_lines(make_file_rows(valid))),
    )
    rejected = quarantined(spark, tmp_path, "block_lines", "file_path", "line")
    assert rejected == {
        ("a.zip", "total"),
        ("a.zip", "1"),
        ("cut.zip", None),
        ("flipped.zip", None),
    }


def test_computes_medians_from_download_folder(spark, tmp_path):
    header = "county,tract,block,state,place,stab,PlaceName,pop20,afact\r\nlabels\r\n"
    line_template = '08043,0201.00,{},08,11810,CO,"Ca\N{LATIN SMALL LETTER N WITH TILDE}on ""Old"" city, CO",5,1\r\n'
    values = [
        f"08043020100{block},{value},0.5"
        for block, value in [(1000, 100), (1001, 101), (1002, 9e9)]
    ]
    files = {
        "values/block 1.zip": build_zip(
            {"datablock_1.csv": "\n".join([",".join(BLOCK_COLUMNS), *values])}
        ),
        "crosswalk/xwalk2022_b.csv": (
            header + "".join(map(line_template.format, [1000, 1001, 1002])) + "08043,02"
        ).encode("latin-1"),
        "crosswalk/xwalk2022_a.csv": f"{header}08043,020100,1002,08,99999,CO,,x,\r\n".encode(),
        "crosswalk/XWALK2022_0.csv": f"{header}08043,020100,1000,08,99999,CO,,1,1\r\n".encode(),
    }
    for name, content in files.items():
        (path := tmp_path / "down loads" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_bytes(content)
    result = downloads.place_home_values_from_folder(
        spark, str(tmp_path / "down loads"), str(tmp_path / "out")
    )
    assert result.collect() == [("0811810", 'Cañon "Old" city, CO', "CO", 100, 0.5)]
    assert quarantined(
        spark, tmp_path / "out", "crosswalk_lines", "file_path", "line_no"
    ) == {("crosswalk/xwalk2022_b.csv", 6)}
    assert (
        spark.read.parquet(
            Output.at(spark, str(tmp_path / "out")).current("rollup_checks").path
        ).count()
        == 6
    )


def test_computes_medians_from_sample_files(spark, sample, tables):
    lines = [
        line | {"src_file": line["file_path"]}
        for line in crosswalk_lines(sample.rows("raw_files"))
    ]
    parsed = tables(
        block_values=list(block_lines(sample.rows("raw_files"))), block_crosswalk=lines
    )
    assert_same_rows(
        downloads.place_home_values_from_files(spark, sample.path),
        parsed.expected("place_home_values"),
    )


def test_changes_between_releases(spark, sample):
    def compute_block_medians(rows):
        values_by_block = defaultdict(list)
        for row in rows:
            if (
                re.fullmatch("[0-9]{15}", row["block_2020"] or "")
                and (row["p50_avm_202312"] or 0) > 0
            ):
                values_by_block[row["block_2020"]].append(row["p50_avm_202312"])
        return {
            block: statistics.median(values)
            for block, values in values_by_block.items()
        }

    old = compute_block_medians(block_lines(sample.rows("raw_files")))
    new = compute_block_medians(sample.rows("block_values"))
    blocks_by_tract, expected = defaultdict(set), []
    for block in old | new:
        blocks_by_tract[block[:11]].add(block)
    for tract, blocks in blocks_by_tract.items():
        factors = [
            new[block] / old[block] for block in blocks if block in old and block in new
        ]
        counts = {
            "added_blocks": len(blocks.difference(old)),
            "removed_blocks": len(blocks.difference(new)),
        }
        median = statistics.median(factors) if factors else None
        expected.append(
            {
                "tract_2020_id": tract,
                "kept_blocks": len(factors),
                **counts,
                "median_factor": median,
            }
        )
    assert_same_rows(
        value_statistics.tract_release_changes(spark, sample.path), expected
    )


def test_survey_response_edge_cases(spark, tables, tmp_path):
    header = '["GEO_ID", "B19013_001E"]'
    valid_payloads = [
        f'[{header}, ["US00001", "1"], ["US00002", "2"], ["US00003", "3"], ["US00003", "-666666666"], [null, "9"]]',
        '[["b19013_001e", "x", "geo_id"], [null, "", "US00001", "x"], ["5"], ["(X)", "", "US00004"], ["+7", "", "5"]]',
    ]
    invalid_payloads = [
        None,
        "",
        "<html>",
        "{}",
        "[]",
        '[["GEO_ID"], ["US00002"]]',
        f'[{header}, ["US00002", "8"]',
    ]
    invalid_payloads += [
        invalid_payloads[-1] + suffix
        for suffix in ("]]", "] x", ", null]", ', "text"]', ", {}]")
    ]
    rows = [
        {
            "response_id": n,
            "table_code": "B19013",
            "fetched_at": make_timestamp(1),
            "payload": payload,
        }
        for n, payload in enumerate(valid_payloads + invalid_payloads)
    ]
    result = survey.metro_incomes(
        spark, tables(survey_responses=rows).path, str(tmp_path)
    )
    assert dict(result.collect()) == {
        "00001": None,
        "00002": 2,
        "00003": -666666666,
        "00004": None,
        "5": None,
    }
    rejected_df = spark.read.parquet(
        Output.at(spark, str(tmp_path)).current("metro_incomes_quarantine").path
    )
    assert {row.payload for row in rejected_df.collect()} == set(invalid_payloads)


def test_reads_sample_geojson_and_edge_case_features(spark, sample, tables, tmp_path):
    geometries = [
        {
            "coordinates": [[[0, 0, 9], [2, 2, 9], [2, 0, 9], [0, 2, 9], [0, 0, 9]]],
            "type": "Polygon",
        },
        {"type": "Polygon", "coordinates": []},
        {"type": "MultiPolygon", "coordinates": []},
        {"type": "Point", "coordinates": [1, 2]},
        None,
    ]
    features = [
        {
            "geometry": geom,
            "properties": {"GEOID": "01", "NAMELSAD": 'é "x"'},
            "type": "Feature",
        }
        for geom in geometries
    ]
    features.append({"type": "Feature", "properties": None})
    collection = (
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
        .replace("[]", "[ ]")
        .encode()
    )
    lines = "\r\n".join(
        [
            '{"type": "Feature", "prop',
            "",
            *map(json.dumps, features),
            '{"type": "Feature"} {',
        ]
    ).encode()
    edge_cases = {
        "a.geojson": "\N{BOM}".encode() + collection,
        "cut.geojson": collection[:-1],
        "b.geojsonl": lines,
    }
    files = sample.rows("boundary_files") + make_file_rows(
        edge_cases | {"none.geojson": b'{"features": []}'}
    )
    result = downloads.read_geojson_features(
        spark, tables(boundary_files=files).path, str(tmp_path)
    )
    assert_same_rows(result, list(geojson_features(files)))
    rejected = quarantined(
        spark, tmp_path, "geojson_features", "file_path", "feature_no"
    )
    assert {row for row in rejected if "/" not in row[0]} == {
        ("cut.geojson", None),
        ("b.geojsonl", 1),
        ("b.geojsonl", 9),
    }


def test_shapefile_edge_cases(spark, tables, tmp_path):
    outer_shell = box(0, 0, 10, 10)[::-1]
    outer_hole = box(1, 1, 9, 9)
    inner_shell = box(2, 2, 8, 8)[::-1]
    inner_hole = ring((2, 5), (4, 4), (4, 6))
    records = [
        (True, "gone", [outer_shell]),
        (False, " Peña", [inner_hole, outer_shell, inner_shell, outer_hole]),
        (False, "", None),
    ]
    latin1 = build_shapefile(records, "latin-1")
    utf8 = build_shapefile(records, "utf-8") | {"layer.cpg": "UTF-8\n"}
    corrupt = {
        "bare.zip": build_zip({"layer.shp": latin1["layer.shp"]}),
        "cut.zip": build_zip(latin1)[:-9],
    }
    corrupt["short.zip"] = build_zip(latin1 | {"layer.shp": latin1["layer.shp"][:-40]})
    data = tables(
        boundary_files=make_file_rows(
            {"latin.zip": build_zip(latin1), "utf8.zip": build_zip(utf8), **corrupt}
        )
    )
    result = collect_by_key(
        downloads.read_shapefile_archives(spark, data.path, str(tmp_path)),
        "file_path",
        "record_no",
    )
    assert set(result) == {
        (path, record_no) for path in ("latin.zip", "utf8.zip") for record_no in (2, 3)
    }
    for path in ("latin.zip", "utf8.zip"):
        *attributes, wkt = list(result[path, 2].values())[2:]
        assert attributes == [None, " Peña", None, 2, 2, 19, 70] and brute.parse_wkt(
            wkt
        ) == [[outer_shell, outer_hole], [inner_shell, inner_hole]]
        assert list(result[path, 3].values())[2:] == [None] * 8
    assert quarantined(spark, tmp_path, "shapefile_records", "file_path") == {
        (path,) for path in corrupt
    }


def test_resolves_crosswalk_columns_by_header(spark):
    shards = [
        (
            "xwalk2022_a.csv",
            b'"Block",extra,IntPtLon,county\nlabels\n1000,"x,y",-105.5,08043\ncut,off',
        ),
        (
            "xwalk2022_b.csv",
            b"names\nlabels\n08044,0201.00,2000,08,11810,CO,Example,5,1",
        ),
    ]
    df = parse_crosswalk_files(
        create_df(spark, shards, FILES_SCHEMA), by_header=True
    ).orderBy("file_path", "line_no")
    assert df.select("county", "block", "intptlon", "pop20", "reason").collect() == [
        ("08043", "1000", -105.5, None, None),
        (*[None] * 4, "wrong number of fields"),
        ("08044", "2000", None, 5, None),
    ]


def test_sample_shapefiles_preserve_non_deleted_records_and_coordinates(spark, sample):
    result = collect_by_key(
        downloads.read_shapefile_archives(spark, sample.path), "file_path", "record_no"
    )
    for path, archive in iter_valid_archives(sample.rows("boundary_files")):
        members = {name[-3:]: archive.read(name) for name in archive.namelist()}
        record_count, header_size, record_size = struct.unpack_from(
            "<IHH", members.get("dbf", bytes(12)), 4
        )
        for index in range(record_count):
            record = members["dbf"][header_size + index * record_size :][
                :record_size
            ].decode("utf-8" if "cpg" in members else "latin-1")
            if not record.startswith("*"):
                row = result.pop((path, index + 1))
                assert sorted(record.replace(" ", "")) == sorted(
                    "".join(filter(None, list(row.values())[2:5])).replace(" ", "")
                )
                offset, word_count = struct.unpack_from(
                    ">ii", members["shx"], 100 + 8 * index
                )
                content, rings = members["shp"][2 * offset + 8 :][
                    : 2 * word_count
                ], brute.get_rings(row["wkt"] and brute.parse_wkt(row["wkt"]))
                assert len(content) == (
                    44 + 4 * len(rings) + 16 * row["points"] if rings else 4
                )
                assert all(
                    b"".join(struct.pack("<2d", *point) for point in coords) in content
                    for coords in rings
                )
                assert (row["polygons"] or 0) == sum(
                    brute.signed_area(coords) < 0 for coords in rings
                )


def change(change_id, geoid, wkb_bytes, srid=4269, day=1, name=None):
    timestamps = {"revised_at": make_timestamp(day), "received_at": make_timestamp(20)}
    return {
        "change_id": change_id,
        "geoid": geoid,
        "namelsad": name,
        "stusps": "BB",
        "srid": srid,
        "wkb": wkb_bytes,
        **timestamps,
    }


def test_wkb_decode_statuses(spark, tables):
    shape = [[box(0, 1, 4, 5), box(1, 2, 2, 3)]]
    cases = [
        *(
            (wkb(shape, order, multi), ["ok", 1, 2, 10, 0, 1, 4, 5])
            for order in "<>"
            for multi in (True, False)
        ),
        (wkb(shape, ">")[:9] + wkb(shape, "<", False), ["ok", 1, 2, 10, 0, 1, 4, 5]),
        *((empty, ["ok", 0, 0, 0]) for empty in (wkb([]), wkb([[]], multi=False))),
        (None, ["missing"]),
        *(
            (struct.pack("<BI", 1, geometry_type), ["unsupported"])
            for geometry_type in (1, 1003)
        ),
        *(
            (bad, ["corrupt"])
            for bad in (
                b"",
                b"\1\3",
                wkb(shape)[:-1],
                wkb(shape) + b"\0",
                b"\7" + wkb(shape)[1:],
            )
        ),
        (struct.pack("<BII", 1, 6, 2**32 - 1), ["corrupt"]),
    ]
    data = tables(
        place_revisions=[
            change(n, "a", wkb_bytes) for n, (wkb_bytes, _) in enumerate(cases)
        ]
        * 2
    )
    result = collect_by_key(
        revisions.decode_wkb_boundaries(spark, data.path), "change_id"
    )
    actual = [
        [value for value in list(result[n].values())[3:] if value is not None]
        for n in range(len(cases))
    ]
    assert actual == [expected for _, expected in cases]


def test_reprojects_and_upserts_boundary_changes(spark, tables, tmp_path):
    mercator_shape = [[box(0, 0, 111319.49079327357, 111325.14286638486)]]
    changes = [
        change(1, "redrawn", wkb(mercator_shape), 3857, day=5),
        change(2, "redrawn", wkb([[box(0, 0, 3, 3)]]), day=4, name="late"),
        change(3, "redrawn", wkb(mercator_shape), None, day=9),
        change(4, "kept", wkb(mercator_shape)[:20], day=9),
        change(5, "new", wkb([[box(0, 0, 3, 3)]]), 4326, name="first"),
        change(6, "new", wkb([]), name="second"),
        change(7, "vast", wkb([[box(2500, 0, 9000, 2)]]), 4326),
    ]
    existing_places = [
        {
            "geoid": "redrawn",
            "namelsad": "Old",
            "stusps": "AA",
            "geometry": {"srid": 4269, "polygons": []},
        },
        {"geoid": "kept", "stusps": "AA"},
    ]
    data = tables(place_shapes=existing_places, place_revisions=changes * 2)
    reprojected = collect_by_key(
        revisions.reproject_boundaries(spark, data.path), "change_id"
    )
    assert set(reprojected) == {1, 2, 5, 6, 7}
    assert list(reprojected[1].values())[2:] == pytest.approx([3857, 5, 1, 0, 0, 1, 1])

    for _ in range(2):
        merged = collect_rows(
            revisions.merge_place_revisions(spark, data.path, str(tmp_path))
        )
        assert sorted(tuple(row.values()) for row in merged) == [
            ("kept", None, "AA", "kept", None, None, None),
            ("new", "second", "BB", "inserted", 6, 0, 0),
            ("redrawn", "Old", "BB", "updated", 1, 5, pytest.approx(1)),
            ("vast", None, "BB", "inserted", 7, 5, pytest.approx(13_000)),
        ]
        assert (
            len(Output.at(spark, str(tmp_path)).attempts("revised_places_changes")) == 1
        )
    assert quarantined(spark, tmp_path, "boundary_changes", "change_id") == {(3,), (4,)}


def test_sample_wkb_round_trip(spark, sample, tmp_path):
    result = collect_by_key(
        revisions.decode_wkb_boundaries(spark, sample.path, str(tmp_path)), "change_id"
    )
    source_wkb = {
        row["change_id"]: row["wkb"] for row in sample.rows("place_revisions")
    }
    stored_df = spark.read.parquet(
        (
            Output.at(spark, str(tmp_path)).current("decoded_boundaries")
            / "quarantined=false"
        ).path
    )
    decoded = collect_by_key(stored_df, "change_id")
    assert set(result) == set(source_wkb) and set(decoded) == {
        key for key, row in result.items() if row["status"] == "ok"
    }
    for key, row in decoded.items():
        variants = [(polygons(row), True), (polygons(row) or [[]], False)]
        assert source_wkb[key] in [
            wkb(shape, order, multi) for order in "<>" for shape, multi in variants
        ]
