"""Test column functions on hand-picked edge cases."""

import csv
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from homeground.functions import geometry as shape
from homeground.functions import ids, numbers, text
from homeground.plans.ratios import category, rounded
from tests.brute_force import box
from tests.support import create_df, geometry, collect_rows


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, input_type):
        df = create_df(spark, [(value,) for value in values], f"value {input_type}")
        return [
            row["result"]
            for row in collect_rows(df.select(column_fn("value").alias("result")))
        ]

    return evaluate


def test_rounds_doubles_half_to_even_without_negative_zero(apply):
    assert apply(numbers.round_half_even, [100.5, 101.5, None], "double") == [
        100,
        102,
        None,
    ]
    rounded_values = apply(
        rounded, [0.25, 0.8500000000000001, 2.85, 2.95, -0.04], "double"
    )
    assert list(map(str, rounded_values)) == ["0.2", "0.8", "2.8", "3.0", "0.0"]


def test_category_upper_bounds_are_inclusive_after_rounding(apply):
    ratios = [
        None,
        math.nan,
        -13333.3,
        0.05,
        0.1,
        2.94,
        2.95,
        4.9,
        4.95,
        9.95,
        14.9,
        14.95,
    ]
    labels = [
        label.split(":")[0]
        for label in apply(lambda value: category(rounded(value)), ratios, "double")
    ]
    expected = (
        ["No Data"] * 4
        + ["Highly Inclusive"] * 2
        + ["Inclusive"] * 2
        + ["At-Risk"]
        + ["Exclusionary"] * 2
    )
    assert labels == [*expected, "Extremely Exclusionary"]


def test_numbers_are_parsed_strictly(apply):
    values = [
        "1",
        "-2.5e+3",
        ".5",
        "+7.",
        "NaN",
        "NA",
        "Infinity",
        " 1",
        "1d",
        "1\n",
        "",
        None,
    ]
    parsed = apply(
        lambda value: numbers.parse_number(value, numbers.DECIMAL_PATTERN, "double"),
        values,
        "string",
    )
    assert parsed == [1, -2500, 0.5, 7, *[None] * 8]
    parsed = apply(
        lambda value: numbers.parse_number(value, numbers.INTEGER_PATTERN, "int"),
        ["007", "1.0", "9" * 12],
        "string",
    )
    assert parsed == [7, None, None]


def test_formats_dollars_and_decimals(apply):
    assert apply(text.dollars, [1234567, -1234, 0, None], "bigint") == [
        "$1,234,567",
        "-$1,234",
        "$0",
        None,
    ]
    assert apply(text.dollars, [1.2e9], "double") == ["$1,200,000,000"]
    assert apply(
        lambda value: text.format_decimal(value, 1), [3.0, 3.4, 0.1, 1.5e7], "double"
    ) == ["3", "3.4", "0.1", "15000000"]


def test_templates_render_nulls_as_na_and_do_not_escape(apply):
    assert apply(
        lambda _: text.render_template("<{value}> "), ["A & {b}", None], "string"
    ) == ["<A & {b}> ", "<NA> "]


def test_search_keys_ignore_case_accents_and_punctuation(apply):
    names = [
        'St. Mary\'s "Old" Cañon-Vāle & Co ',
        "Cafe\N{COMBINING ACUTE ACCENT}",
        None,
    ]
    assert apply(text.search_key, names, "string") == [
        "st marys old canon vale co",
        "cafe",
        None,
    ]


def test_csv_parsing_matches_standard_library(apply):
    lines = [
        'a,"b, c",',
        ',"",""""',
        '"say ""hi""",x"y, z ',
        'cut,"off, her',
        '"a"b,c',
        ",",
    ]
    parsed = apply(
        lambda line: F.transform(text.split_csv_fields(line), text.csv_value),
        lines,
        "string",
    )
    assert parsed == [
        [field or None for field in next(csv.reader([line]))] for line in lines
    ]


def test_json_must_be_exactly_one_value(apply):
    texts = [
        '[["a"]]\n',
        "{}",
        '[["a"]',
        '[["a"]]]',
        "[1] [2]",
        "1, 2",
        "<html>",
        "",
        None,
    ]
    assert apply(text.is_complete_json, texts, "string") == [True, True, *[False] * 7]


def test_block_ids_are_exactly_fifteen_ascii_digits(apply):
    values = [
        "0" * 15,
        "0" * 14,
        "0" * 15 + " ",
        "0" * 15 + "\n",
        "\N{ARABIC-INDIC DIGIT ONE}" * 15,
        None,
    ]
    assert apply(ids.is_block_id, values, "string") == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]
    assert apply(ids.digit_sum, ["0744100", "9x9 ", ""], "string") == [16, 18, 0]


def test_geometry_metrics_handle_holes_empty_geometries_and_nulls(apply):
    shapes = [
        geometry([[box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)], [box(5, 5, 6, 7)]]),
        geometry([]),
        None,
    ]
    assert apply(shape.polygon_area, shapes, shape.GEOMETRY_TYPE) == [17, 0, None]
    assert apply(shape.hole_count, shapes, shape.GEOMETRY_TYPE) == [1, 0, None]
    assert apply(shape.point_count, shapes, shape.GEOMETRY_TYPE) == [15, 0, None]
    bounds = apply(
        lambda value: F.array(*shape.bounds(shape.get_points(value))),
        shapes,
        shape.GEOMETRY_TYPE,
    )
    assert bounds == [[0, 0, 6, 7], [None] * 4, [None] * 4]
    assert apply(shape.to_wkt, shapes[1:], shape.GEOMETRY_TYPE) == [
        "MULTIPOLYGON EMPTY",
        None,
    ]


def test_reprojection(apply):
    shapes = [
        geometry([[[[-10018754.171394622, 5621521.486192066]]]], 3857),
        geometry([[[[1.5, 2.5]]]], 4269),
        None,
    ]
    from_mercator, *others = apply(shape.to_wgs84, shapes, shape.GEOMETRY_TYPE)
    assert from_mercator == geometry([[[pytest.approx([-90, 45])]]], 4326)
    assert others == [geometry([[[[1.5, 2.5]]]], 4326), None]
    with pytest.raises(PySparkException, match="EPSG:2163"):
        apply(shape.to_wgs84, [geometry([], 2163)], shape.GEOMETRY_TYPE)
