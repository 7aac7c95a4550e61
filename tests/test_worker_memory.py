"""Peak Python worker memory must not grow with the number of rows in a task."""

import math
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homeground.functions import outlines, shapes, vector_tiles, wkb
from homeground.functions.arrow import arrow_function
from homeground.kernels.batches import Shapes
from homeground.session import ARROW_BATCH_SETTING, limit_arrow_batches
from homeground.sinks.output import Output
from homeground.streaming.runner import run_available_now
from tests.brute_force import box
from tests.support import create_df

MB = 1 << 20


def generate_star_outlines(count, corners=200, shift=0.0):
    """Generate a grid of star-shaped polygons, 100 per row, with every 50th set to null."""

    def build_ring(x, y):
        polar_coords = (
            (0.05 + 0.004 * (n % 5 == 0), math.tau * n / corners)
            for n in [*range(corners), 0]
        )
        return [
            [x + radius * math.cos(angle), y + radius * math.sin(angle)]
            for radius, angle in polar_coords
        ]

    return pa.array(
        [
            [[build_ring(n % 100 / 5 + shift, n // 100 / 5)]] if n % 50 else None
            for n in range(count)
        ]
    )


@pytest.fixture(scope="module")
def polygons():
    return generate_star_outlines(1000)


@pytest.fixture
def worker(spark, monkeypatch):
    """Return a runner that captures a column function's Arrow UDF and calls it in-process on one batch."""

    def run(function, *arrays, **options):
        udfs, arrow_udf = [], F.arrow_udf
        with monkeypatch.context() as patch:
            patch.setattr(
                F,
                "arrow_udf",
                lambda func, return_type: udfs.append(func)
                or arrow_udf(func, return_type),
            )
            function(*["column"] * len(arrays), **options)
        return udfs[0](*arrays)

    return run


@pytest.fixture
def in_little_memory(worker):
    """Wrap `worker` to assert that its result matches an unchunked call and peak NumPy memory stays low."""

    def run(function, *arrays, **options):
        expected = function.__wrapped__(*arrays, **options)
        tracemalloc.start()
        try:
            result, (_, peak) = (
                worker(function, *arrays, **options),
                tracemalloc.get_traced_memory(),
            )
        finally:
            tracemalloc.stop()
        assert result.equals(expected.cast(result.type))
        assert peak < 16 * MB
        return result

    return run


def test_arrow_batch_size_is_bounded_for_large_rows(spark):
    @arrow_function("bigint")
    def get_batch_bytes(texts):
        return pa.array([texts.get_total_buffer_size()] * len(texts))

    text_df = spark.range(3000, numPartitions=1).select(
        F.rpad("id", 4000, "x").alias("text")
    )
    sizes = [size for (size,) in text_df.select(get_batch_bytes("text")).collect()]
    assert len(sizes) == 3000 and max(sizes) < 2 * MB


def test_job_batch_size_applies_unless_overridden_by_session(spark):
    session = spark.newSession()
    for size in (100, 200):
        limit_arrow_batches(session, size)
        assert session.conf.get(ARROW_BATCH_SETTING) == str(size)
    session.conf.set(ARROW_BATCH_SETTING, 300)
    limit_arrow_batches(session, 100)
    assert session.conf.get(ARROW_BATCH_SETTING) == "300"


def test_oversized_geometry_among_nulls_is_not_split(spark):
    _, large = generate_star_outlines(2, corners=30_000).to_pylist()
    df = create_df(
        spark,
        [(None,), (None,), (large,), ([],)],
        "shape array<array<array<array<double>>>>",
    ).coalesce(1)
    oriented = [
        shape
        for (shape,) in df.select(shapes.orient("shape", clockwise=True)).collect()
    ]
    assert oriented == [None, None, [[large[0][0][::-1]]], []]


def test_from_polygons_uses_bounded_memory(in_little_memory, polygons):
    edge_counts = (
        in_little_memory(outlines.from_polygons, polygons).value_lengths().to_pylist()
    )
    assert edge_counts == [200 if n % 50 else 0 for n in range(1000)]


@pytest.fixture(scope="module")
def regions(polygons):
    return outlines.from_polygons.__wrapped__(polygons)


def test_to_polygons_uses_bounded_memory(in_little_memory, regions):
    assert len(in_little_memory(outlines.to_polygons, regions).flatten()) == 980


def test_vector_tiling_uses_bounded_memory(in_little_memory, polygons):
    layer = Shapes.from_arrow(polygons)
    tiles = in_little_memory(
        vector_tiles.draw_in_tiles,
        layer._replace(points=layer.points * 4e-8).to_arrow(),
    )
    assert [
        bool(tile_count) for tile_count in tiles.value_lengths().to_pylist()
    ] == polygons.is_valid().to_pylist()


@pytest.fixture(scope="module")
def overlapping():
    return outlines.from_polygons.__wrapped__(
        generate_star_outlines(1000, corners=40, shift=0.03)
    )


def test_difference_uses_bounded_memory(in_little_memory, regions, overlapping):
    result = in_little_memory(
        outlines.difference,
        regions,
        pa.ListArray.from_arrays(list(range(1001)), overlapping),
    )
    assert result.field("meets").true_count == 980


def test_simplification_and_validation_use_bounded_memory(in_little_memory, polygons):
    simplified = in_little_memory(
        shapes.thin, polygons, tolerance=0.001, known_valid=True
    )
    assert simplified.nbytes < polygons.nbytes
    assert (
        in_little_memory(shapes.fault, simplified).is_null().equals(polygons.is_valid())
    )


def test_clipping_and_intersection_area_use_bounded_memory(
    in_little_memory, regions, overlapping
):
    assert len(in_little_memory(outlines.cut, regions, size=1 << 38).flatten()) > 980
    assert (
        sum(
            area > 0
            for area in in_little_memory(
                outlines.shared_area, regions, overlapping
            ).to_pylist()
        )
        == 980
    )


def test_arrow_batch_size_is_bounded_in_streaming_queries(spark, tmp_path):
    @arrow_function("bigint")
    def get_batch_bytes(texts):
        return pa.array([texts.get_total_buffer_size()] * len(texts))

    def record_sizes(batch_df, _batch_id):
        sizes.extend(
            size for (size,) in batch_df.select(get_batch_bytes("text")).collect()
        )

    sizes, input_path = [], str(tmp_path / "feed")
    spark.conf.unset(ARROW_BATCH_SETTING)
    spark.range(3000, numPartitions=1).select(
        F.rpad("id", 4000, "x").alias("text")
    ).write.parquet(input_path)
    stream = (
        spark.readStream.schema("text string")
        .parquet(input_path)
        .writeStream.foreachBatch(record_sizes)
    )
    run_available_now(stream, Output.at(spark, str(tmp_path / "output")), "sizes")
    assert len(sizes) == 3000 and max(sizes) < 2 * MB


def test_geometry_repair_uses_bounded_memory(in_little_memory, polygons):
    bow_tie = pa.array([[[[[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]]]], polygons.type)
    result = in_little_memory(shapes.repair, pa.concat_arrays([polygons, bow_tie]))
    assert result.field("repaired").to_pylist() == [False] * 1000 + [True]


def test_union_and_ring_extraction_use_bounded_memory(in_little_memory, regions):
    merged = in_little_memory(
        outlines.union, pa.ListArray.from_arrays(list(range(0, 1001, 2)), regions)
    )
    faces = in_little_memory(outlines.faces, merged).flatten()
    assert (
        in_little_memory(outlines.ring_stretches, faces.field("shore"))
        .flatten()
        .field("closed")
        .true_count
        == 980
    )


def test_wkb_decoding_and_area_calculation_use_bounded_memory(
    in_little_memory, polygons
):
    decoded = in_little_memory(wkb.from_wkb, wkb.encode_wkb(polygons)).field("polygons")
    assert decoded.equals(polygons)
    assert in_little_memory(shapes.region_area, decoded).null_count == 20


def run_with_peak_memory(function, *arrays, **options):
    """Run a column function on one batch and return its result and peak NumPy memory in bytes."""
    tracemalloc.start()
    try:
        return (
            function.__wrapped__(*arrays, **options),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_assigning_holes_to_shells_in_large_geometry_uses_bounded_memory():
    y_coords = [[(4 * n + step) / 256 for step in range(4)] for n in range(1500)]
    parts = [
        [box(0, south, 1, north), box(0.25, low, 0.5, high)]
        for south, low, high, north in y_coords
    ]
    result, peak = run_with_peak_memory(
        outlines.to_polygons, outlines.from_polygons.__wrapped__(pa.array([parts]))
    )

    def get_vertex_sets(shape):
        return [[set(map(tuple, ring)) for ring in polygon] for polygon in shape]

    assert get_vertex_sets(result[0].as_py()) == get_vertex_sets(parts)
    assert peak < 48 * MB


def test_simplifying_dense_ring_uses_bounded_memory():
    num_vertices = 20_000
    polar_coords = (
        (0.05 + 0.0004 * (n * n % 97) / 97, math.tau * n / num_vertices)
        for n in [*range(num_vertices), 0]
    )
    ring = [
        [radius * math.cos(angle), radius * math.sin(angle)]
        for radius, angle in polar_coords
    ]
    simplified, peak = run_with_peak_memory(
        shapes.thin, pa.array([[[ring]]]), tolerance=0.001, known_valid=True
    )
    ((simplified_ring,),) = simplified[0].as_py()
    assert set(map(tuple, simplified_ring)) < set(map(tuple, ring))
    assert shapes.fault.__wrapped__(simplified).to_pylist() == [None]
    assert peak < 64 * MB
