"""Tests for strict ID and timestamp parsing, labels and geospatial functions on synthetic data."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import array_contains, lit

from moodmill.functions import geo, labels, values
from tests import brute_force
from tests.helpers import apply_column_function, make_df
from tests.odd_tables import TIMESTAMPS

ID_CASES = {
    "007": 7,
    str(2**63 - 1): 2**63 - 1,
    str(2**63): None,
    "+7": None,
    "7\n": None,
    "٣": None,
}
TYPE_INFERENCE_CASES = {
    None: "null",
    "-2147483648": "int",
    "+2147483648": "bigint",
    str(2**63): "double",
    "1.03E+17": "double",
    ".5": "double",
    "2016-02-29 23:59:59": "timestamp",
    "2018-02-29 23:59:59": "string",
    " 7": "string",
    "NaN": "string",
    ".": "string",
}
API_TIMESTAMP_CASES = {
    "Mon Mar 11 02:30:00 +0000 2018": datetime(2018, 3, 11, 2, 30),
    "Sun Dec 31 22:00:00 -0530 2017": datetime(2018, 1, 1, 3, 30),
    "Thu Mar 01 00:10:00 +0045 2018": datetime(2018, 2, 28, 23, 25),
    "Fri Feb 30 10:00:00 +0000 2018": None,
    "Fri Feb 02 24:00:00 +0000 2018": None,
    "yesterday": None,
}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (values.parse_id, ID_CASES),
        (values.value_kind, TYPE_INFERENCE_CASES),
        (values.parse_service_time, API_TIMESTAMP_CASES),
        (
            values.parse_time,
            {text: brute_force.parse_timestamp(text) for text in TIMESTAMPS},
        ),
    ],
)
def test_strings_are_parsed_strictly(spark, function, expected):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


def test_only_positive_label_is_recoded(spark):
    assert apply_column_function(
        spark, labels.recode_sentiment, [0, 2, 4, -1, None], "int"
    ) == [0, 2, 1, -1, None]


def test_draw_is_deterministic_for_key_and_seed(spark):
    keys = ["1", "é", "", None]
    samples = apply_column_function(spark, lambda key: labels.draw(key, 2000), keys)
    assert samples == [brute_force.draw(key or "", 2000) for key in keys]


def test_distance_across_antimeridian(spark):
    def distance_from_reference(lon):
        return geo.distance_km(lit(0), lon, lit(0), lit(179.5))

    distances = apply_column_function(
        spark, distance_from_reference, [179.5, -179.5, -0.5], "double"
    )
    assert distances == pytest.approx([0, 111.195, 20015.087], abs=0.001)


def test_covering_cells_have_no_false_negatives(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(5000):
        lat = rng.uniform(-90, 90)
        lon = rng.choice([180, rng.uniform(-180, 180)])
        nearby_point = (
            max(-90, min(90, rng.gauss(lat, 3))),
            (rng.gauss(lon, 8) + 180) % 360 - 180,
        )
        rows.append((lat, lon, *nearby_point))
    points_df = make_df(spark, "lat double, lon double, y double, x double", rows)
    # Set each radius so that the point lies exactly on the circle's boundary.
    radius = geo.distance_km(points_df.y, points_df.x, points_df.lat, points_df.lon)
    circles_df = points_df.withColumn("radius", radius)
    cells = geo.covering_cells(circles_df.lat, circles_df.lon, circles_df.radius)
    assert (
        circles_df.filter(
            array_contains(cells, geo.grid_cell(points_df.y, points_df.x))
        ).count()
        == 5000
    )
