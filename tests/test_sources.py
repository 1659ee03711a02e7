"""Tests for the raw file readers. The malformed lines are synthetic."""

import gzip
from datetime import date

import pytest

from isotherm.operators.stations import get_station_coordinates
from isotherm.sources import files
from isotherm.sources.inference import read_inferred
from tests.networks import SAMPLE_STATIONS
from tests.support import assert_same_rows, get_physical_plan, settings, write_files

DAY = date(2013, 7, 1)
NULL_FIELDS = (None,) * 5


@pytest.fixture(params=["whole files", "tiny splits"])
def any_splits(request, spark):
    """Run the test once with many files per task, and once with many tasks per file."""
    small_split_conf = {"spark.sql.files.maxPartitionBytes": 200}
    whole_file_conf = {"spark.sql.files.minPartitionNum": 1}
    split_conf = small_split_conf if request.param == "tiny splits" else whole_file_conf
    with settings(spark, {"spark.sql.files.openCostInBytes": 0, **split_conf}):
        yield


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    expected = {
        "007;2013-07-01;06:00:01;-3.1;G ;extra": (7, DAY, 21601, -3.1, "G "),
        "S7;2013-07-01;24:00:00;3,1;": (None, DAY, None, None, None),
        "7;2013-02-30": (7, None, None, None, None),
        '"7;2013-07-01";06:00:01; 5;"G"': (None, None, 21601, None, '"G"'),
        "7,2013-07-01,06:00:01,5,G": NULL_FIELDS,
        "\t": NULL_FIELDS,
    }
    folder = write_files(tmp_path, readings=["", *expected, "   "])
    assert_same_rows(files.read_temperatures(spark, folder), expected.values())


@pytest.mark.parametrize("small_bytes", [100, 10**6])
def test_only_first_line_of_each_file_is_header(
    spark, tmp_path, any_splits, monkeypatch, small_bytes
):
    monkeypatch.setattr(files, "_SMALL_FILE_BYTES", small_bytes)

    def make_lines(first_station):
        return [
            f"{station};2013-07-01;00:00:00;1;G"
            for station in range(first_station, first_station + 40)
        ]

    header = "station;day;time;amount;flag"
    folder = write_files(
        tmp_path,
        a=[header, *make_lines(100), header],
        b=make_lines(200),
        c=["", *make_lines(300)],
        d=[header],
        e=[],
        f=make_lines(200),
    )
    stations = [
        None,
        *range(100, 140),
        *range(201, 240),
        *range(201, 240),
        *range(300, 340),
    ]
    assert_same_rows(
        files.read_precipitation(spark, folder).select("station_id"),
        [(station,) for station in stations],
    )
    assert files.read_precipitation(spark, folder, header=False).count() == 163


def test_headers_are_dropped_without_python_udfs(spark, tmp_path):
    plan = get_physical_plan(
        files.read_precipitation(spark, write_files(tmp_path, rain=["header"]))
    )
    assert "Arrow" not in plan and "Python" not in plan


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "rain.csv.gz").write_bytes(
        gzip.compress(b"header\r\n1;2013-07-01;00:00:00;0.5;G\r\n")
    )
    assert_same_rows(
        files.read_precipitation(spark, str(tmp_path)), [(1, DAY, 0, 0.5, "G")]
    )


def test_station_list_preserves_string_fields(spark, tmp_path):
    stations = files.read_station_list(
        spark, write_files(tmp_path, region=[SAMPLE_STATIONS[1], "2; BJÖRKÖ ;x"])
    )
    complete_row = (
        2,
        "Björkö",
        2.0,
        59.4274,
        14.826,
        "1990-01-01 00:00:00",
        "2016-12-31 23:59:59",
        25.5,
    )
    assert_same_rows(stations, [complete_row, (2, " BJÖRKÖ ", None, *NULL_FIELDS)])


def test_station_coordinates_use_last_entry_in_file_and_line_order(
    spark, tmp_path, any_splits
):
    earlier_lines = [f"{line % 3};name;2;{line};15" for line in range(90)]
    folder = write_files(tmp_path, a=earlier_lines, b=["1;name;2;n/a;16"])
    coordinates = get_station_coordinates(files.read_register(spark, folder))
    assert_same_rows(coordinates, [(0, 87.0, 15.0), (1, None, 16.0), (2, 89.0, 15.0)])


def test_lines_are_numbered_per_file(spark, tmp_path, any_splits):
    contents = {
        "a": [f"line {number}" for number in range(150)],
        "b": ["", "same", "same"],
    }
    numbered_df = files.read_numbered_lines(spark, write_files(tmp_path, **contents))
    expected = [
        (f"file:{tmp_path}/{name}.csv", number, text)
        for name, lines in contents.items()
        for number, text in enumerate(lines, 1)
    ]
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize(
    ("min_share", "amount_type", "amounts"),
    [(1.0, "string", ["2", "0.5", "n/a"]), (0.6, "double", [2.0, 0.5, None])],
)
def test_infers_column_types(spark, tmp_path, min_share, amount_type, amounts):
    lines = [
        "a;b;c;d",
        "-1;2013-07-01;06:00:00;2",
        "2; ;07:00:00;0.5",
        "",
        "3;2013-07-01;08:00:00;n/a",
    ]
    columns = ["station", "day", "time", "amount", "absent"]
    df = read_inferred(
        spark,
        write_files(tmp_path, rain=lines),
        columns,
        header=True,
        min_share=min_share,
    )
    assert df.dtypes == list(
        zip(columns, ["bigint", "date", "string", amount_type, "string"])
    )
    times = ["06:00:00", "07:00:00", "08:00:00"]
    assert_same_rows(df, zip([-1, 2, 3], [DAY, None, DAY], times, amounts, [None] * 3))


def test_inference_widens_types_without_data_loss(spark, tmp_path):
    lines = ["61;2013-07-01;3;1"] * 9 + ["S61;14/07/2013;3,1;1.5"]
    df = read_inferred(
        spark, write_files(tmp_path, rain=lines), ["station", "day", "amount", "height"]
    )
    assert_same_rows(
        df, [("61", "2013-07-01", "3", 1.0)] * 9 + [("S61", "14/07/2013", "3,1", 1.5)]
    )


def test_single_decimal_does_not_widen_large_integers_to_double(spark, tmp_path):
    stations = [10**17 + 1, 10**17 + 2]
    df = read_inferred(
        spark,
        write_files(tmp_path, rain=[*stations, "1.5"]),
        ["station"],
        min_share=0.6,
    )
    assert_same_rows(df, [(station,) for station in (*stations, None)])
