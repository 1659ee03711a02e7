"""Test column expressions against known results. Malformed inputs are synthetic."""

import math
import re
from datetime import date, time
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from isotherm.functions import calendar, fields
from isotherm.functions.calendar import Period
from isotherm.functions.expressions import double_array
from isotherm.functions.geo import EARTH_RADIUS_KM, distance_km
from isotherm.functions.kernels import gaussian
from isotherm.sources.literal import create_small_dataframe
from tests import networks
from tests.support import collect_rows, settings


def evaluate(spark, function, data_type, values):
    input_df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in collect_rows(input_df.select(function("value")))]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (fields.to_station, {"007": 7, "9" * 18: 10**18 - 1}, networks.BAD_STATIONS),
        (
            fields.to_decimal,
            {"7": 7.0, "-3.1": -3.1, "00.50": 0.5},
            networks.BAD_NUMBERS,
        ),
        (
            fields.to_second_of_day,
            {"00:00:00": 0, "06:30:15": 23415, "23:59:59": 86399},
            networks.BAD_TIMES,
        ),
        (
            fields.to_date,
            {
                "0001-01-01": date.min,
                "2000-02-29": date(2000, 2, 29),
                "9999-12-31": date.max,
            },
            networks.BAD_DATES,
        ),
    ],
)
def test_parsers_accept_only_exact_formats(spark, ansi, parse, good, bad):
    texts = [*good, *bad, *(f"{text}\n" for text in good)]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse, "string", texts) == [
            good.get(text) for text in texts
        ]


def make_malformed_variants(*texts):
    """Return all variants with two positions replaced by characters that a lenient parser might accept."""
    characters = ["", *"0234569/:- T+.\t\0é"]
    return {
        f"{text[:i]}{a}{text[i + 1 : j]}{b}{text[j + 1 :]}"
        for text in texts
        for i, j in combinations(range(len(text) + 1), 2)
        for a, b in product(characters, repeat=2)
    }


def parse_strictly(parse, pattern, text):
    try:
        return parse(text) if re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def test_date_parsing_matches_python_on_malformed_variants(spark):
    texts = sorted(make_malformed_variants("2013-07-21", "0001-02-28"))
    expected = [
        parse_strictly(date.fromisoformat, fields.DATE_FORMAT, text) for text in texts
    ]
    assert evaluate(spark, fields.to_date, "string", texts) == expected
    expected_labels = [parse_strictly(str, fields.DATE_FORMAT, text) for text in texts]
    assert evaluate(spark, fields.to_date_label, "string", texts) == expected_labels


def test_time_parsing_matches_python_on_malformed_variants(spark):
    texts = sorted(make_malformed_variants("13:47:21", "20:00:00"))
    times = [
        parse_strictly(time.fromisoformat, "([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}", text)
        for text in texts
    ]
    expected = [
        parsed and parsed.hour * 3600 + parsed.minute * 60 + parsed.second
        for parsed in times
    ]
    assert evaluate(spark, fields.to_second_of_day, "string", texts) == expected


def test_non_finite_values_become_null(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, fields.finite_or_null, "double", values) == [
        0.0,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_is_blank_matches_empty_or_space_only_strings(spark):
    assert evaluate(spark, fields.is_blank, "string", ["", "  ", "\t", " x"]) == [
        True,
        True,
        False,
        False,
    ]


def test_seasonal_distance_wraps_and_drifts_with_leap_days(spark):
    expected = {
        "2013-11-04": 1,
        "2012-11-05": 0,
        "2012-11-10": 5,
        "2011-11-05": 1,
        "1950-11-05": 16,
        "2013-05-07": 182,
    }
    expected |= {"2013-05-06": 182, "2013-11-08": 3}
    target = calendar.date_literal(date(2013, 11, 5))
    days = map(date.fromisoformat, expected)
    assert evaluate(
        spark,
        lambda day: calendar.seasonal_distance_days(F.col(day), target),
        "date",
        days,
    ) == [*expected.values()]


def test_time_of_day_distance_wraps_at_midnight(spark):
    seconds = [23 * 3600, 12 * 3600, 6 * 3600 + 1800, 0]
    actual = evaluate(
        spark,
        lambda second: calendar.time_of_day_distance_hours(F.col(second), F.lit(0)),
        "int",
        seconds,
    )
    assert actual == [1, 12, 6.5, 0]


@pytest.mark.parametrize(
    ("day", "second", "text"),
    [(date(1969, 12, 31), 86399, "23:59:59"), (date.min, 61, "00:01:01")],
)
def test_date_and_time_round_trip_through_epoch_seconds(spark, day, second, text):
    epoch_seconds = calendar.to_epoch_seconds(calendar.date_literal(day), F.lit(second))
    assert collect_rows(
        spark.range(1).select(*calendar.epoch_seconds_to_date_and_time(epoch_seconds))
    ) == [(day, text)]


def test_period_bounds_are_inclusive():
    assert Period.years(1950, 2014) == Period(date(1950, 1, 1), date(2014, 12, 31))
    assert Period.strictly_between(date(1950, 1, 1), date(2014, 1, 1)) == Period(
        date(1950, 1, 2), date(2013, 12, 31)
    )
    assert Period.before(date(2013, 11, 5)).last == date(2013, 11, 4)


@pytest.mark.parametrize(
    ("latitude", "longitude", "km"),
    [
        (58.4274, 14.826, 0.0),
        (59.4274, 14.826, 111.125113),
        (67.85, 20.22, 1080.554046),
        (-58.4274, -165.174, math.pi * EARTH_RADIUS_KM),
        (None, 14.826, None),
    ],
)
def test_distance_km_matches_known_values(spark, latitude, longitude, km):
    def distance_to_target(latitude_col):
        return distance_km(
            F.col(latitude_col), F.lit(longitude), F.lit(58.4274), F.lit(14.826)
        )

    assert evaluate(spark, distance_to_target, "double", [latitude]) == [
        pytest.approx(km)
    ]


def test_kernel_is_one_over_e_at_one_bandwidth(spark):
    weights = evaluate(
        spark, lambda distance: gaussian(F.col(distance), 20), "int", [0, 20, 40]
    )
    assert weights == pytest.approx([1, math.exp(-1), math.exp(-4)])


def test_array_literals_preserve_precision(spark):
    values = [0.1 + 0.2, -1e-300, 1 / 3, 5e22]
    assert spark.range(1).select(double_array(values)).first()[0] == values
