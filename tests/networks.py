"""Small station network datasets for tests. All stations, readings and malformed fields are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

NAN, INF = math.nan, math.inf
BIG_ID = 2**62 + 1

# Boundary cases: readings at the period boundaries, at the threshold, at the band limits and on the forecast date.
SAMPLE_TEMPERATURES = [
    "1;1949-12-31;12:00:00;11.0;G",
    "1;1950-01-01;12:00:00;12.0;G",
    "1;2013-07-01;06:00:00;10.0;G",
    "1;2013-07-01;12:00:00;26.0;G",
    "1;2013-07-02;12:00:00;27.0;G",
    "2;2013-07-01;12:00:00;26.0;G",
    "2;2013-07-02;12:00:00;31.0;Y",
    "3;2013-07-01;12:00:00;25.0;G",
    "3;2013-11-04;23:00:00;-3.1;G",
    "3;2013-11-05;06:00:00;4.0;G",
    "2;2014-12-31;18:00:00;10.5;G",
    "2;2015-01-01;00:00:00;-8.0;G",
]
SAMPLE_PRECIPITATION = [
    "1;2013-07-01;06:00:00;60.0;G",
    "1;2013-07-01;07:00:00;50.0;G",
    "1;2013-07-02;06:00:00;10.0;G",
    "2;2013-07-01;06:00:00;150.0;G",
    "3;2013-07-03;06:00:00;200.0;Y",
    "3;2013-07-04;06:00:00;120.0;G",
    "1;1992-12-31;06:00:00;5.0;G",
]
SAMPLE_STATIONS = [
    "1;Alfa;2.0;58.4274;14.826;1940-01-01 00:00:00;2016-12-31 23:59:59;100.0",
    "2;Björkö;2.0;59.4274;14.826;1990-01-01 00:00:00;2016-12-31 23:59:59;25.5",
    "3;Norra;2.0;67.85;20.22;1990-01-01 00:00:00;2016-12-31 23:59:59;450.0",
]
SAMPLE_REGION = SAMPLE_STATIONS[:2]
# Expected report rows for the sample data above.
EXPECTED_REPORTS = {
    "yearly_extremes": [(2013, -3.1, 31.0), (1950, 12.0, 12.0), (2014, 10.5, 10.5)],
    "yearly_extremes_stacked": [
        *(
            (year, kind, only_reading)
            for year, only_reading in {
                1949: 11.0,
                1950: 12.0,
                2014: 10.5,
                2015: -8.0,
            }.items()
            for kind in ("max", "min")
        ),
        (2013, "max", 31.0),
        (2013, "min", -3.1),
    ],
    "station_year_max": [(2013, 2, 31.0), (2013, 1, 27.0), (2013, 3, 25.0)],
    "station_year_min": [(2013, 2, 26.0), (2013, 1, 10.0), (2013, 3, -3.1)],
    "monthly_count_at_least": [(2013, 7, 6), (2014, 12, 1)],
    "monthly_count_above": [(2013, 7, 5)],
    "monthly_distinct_values": [(2013, 7, 4)],
    "monthly_warm_readings": [(1950, 1, 1), (2013, 7, 5), (2014, 12, 1)],
    "monthly_warm_stations": [(1950, 1, 1), (2013, 7, 3), (2014, 12, 1)],
    "station_month_mean": [
        (2013, 7, 2, 28.5),
        (2013, 7, 3, 25.0),
        (2013, 7, 1, 21.0),
        (2014, 12, 2, 10.5),
        (2013, 11, 3, 0.45),
    ],
    "station_month_mean_all": [
        (1, 1949, 12, 11.0),
        (1, 1950, 1, 12.0),
        (1, 2013, 7, 21.0),
        (2, 2013, 7, 28.5),
        (2, 2014, 12, 10.5),
        (2, 2015, 1, -8.0),
        (3, 2013, 7, 25.0),
        (3, 2013, 11, 0.45),
    ],
    "station_month_mean_warm": [
        (2013, 7, 1, 26.5),
        (2013, 7, 2, 28.5),
        (2013, 7, 3, 25.0),
    ],
    "hot_or_wet_days": [
        (1, "2013-07-01", 26.0, None),
        (1, "2013-07-02", 27.0, None),
        (2, "2013-07-01", 26.0, 150.0),
        (3, "2013-07-04", None, 120.0),
    ],
    "hot_day_precip": [(1, 26.0, 60.0), (1, 27.0, 10.0), (2, 26.0, 150.0)],
    "station_extremes_in_bands": [(3, 25.0, 200.0), (1, 27.0, 110.0)],
    "region_station_precip_by_label": [
        (1, "1992-12", 5.0),
        (1, "2013-07", 40.0),
        (2, "2013-07", 150.0),
    ],
    "region_station_month_precip": [
        (1, 1992, 12, 5.0),
        (1, 2013, 7, 40.0),
        (2, 2013, 7, 150.0),
    ],
    "region_monthly_precip": [(2013, 7, 135.0)],
}
# Expected forecasts for the sample data, as hour: (sum kernel, product kernel).
EXPECTED_FORECASTS = {
    0: (14.943337, -3.099795),
    22: (14.998232, -3.096795),
    20: (15.817256, -3.050027),
    18: (16.959823, -2.355720),
    16: (18.165311, 3.556499),
    14: (19.115361, 10.424354),
    12: (19.413220, 11.379381),
    10: (18.903758, 11.359575),
    8: (17.707932, 9.437569),
    6: (16.605228, -0.268649),
    4: (16.052678, -2.964956),
}

BAD_DATES = [
    None,
    "",
    "2013-02-30",
    "2013-13-01",
    "1900-02-29",
    "0000-01-01",
    "2013-7-1",
    "2013-07-1 ",
    "14/07/2013",
]
BAD_DATES += [
    " 2013-07-01",
    "2013-07-01 ",
    "2013-07-01T06",
    "2013",
    "+013-07-01",
    "２０１３-07-01",
    "20130701",
]
BAD_TIMES = [
    None,
    "",
    "24:00:00",
    "06:00",
    "6:00:00",
    "12:61:00",
    "23:59:60",
    " 06:00:00",
    "06:00:00.0",
    "18.00.00",
]
BAD_NUMBERS = ["", "3,1", "n/a", "NaN", "Infinity", "7.5°", "−3.1"]
BAD_NUMBERS += ["+3", "1e3", ".5", "5.", " 5", "5d", "-", '"5"', "٣"]
BAD_STATIONS = ["", "S612345", "-1", "1.0", " 1", "1 ", "1" * 19, "١"]


def make_sample_network() -> dict[str, list[tuple]]:
    def parse_lines(lines, *converters):
        return [
            tuple(convert(field) for convert, field in zip(converters, line.split(";")))
            for line in lines
        ]

    stations = parse_lines(
        SAMPLE_STATIONS, int, str, float, float, float, str, str, float
    )
    return {
        "temperature_readings": parse_lines(
            SAMPLE_TEMPERATURES, int, str, str, float, str
        ),
        "precipitation_readings": parse_lines(
            SAMPLE_PRECIPITATION, int, str, str, float, str
        ),
        "stations": [(entry_no, *station) for entry_no, station in enumerate(stations)],
        "region_stations": stations[:2],
    }


def make_edge_case_network() -> dict[str, list[tuple]]:
    """Build a network covering most kinds of invalid data and many boundary values."""
    rng = random.Random(7)
    temperatures = _make_readings(rng, _random_temperature) + _EDGE_CASE_TEMPERATURES
    precipitation = (
        _make_readings(rng, _random_precipitation) + _EDGE_CASE_PRECIPITATION
    )
    stations = [
        (station, name, 2.0, lat, lon, start, end, 80.0)
        for station, name, lat, lon, start, end in _STATIONS
    ]
    region = [
        station for station in stations if station[0] in (1, 2, 9, 40, BIG_ID, None)
    ]
    return {
        "temperature_readings": temperatures,
        "precipitation_readings": precipitation,
        "stations": rng.sample(
            [(entry_no, *station) for entry_no, station in enumerate(stations)],
            len(stations),
        ),
        "region_stations": region,
        "temperature_deliveries": _make_deliveries(rng, temperatures),
        "forecast_requests": _REQUESTS,
        "temperature_lines": _lines(rng, temperatures),
        "precipitation_lines": _lines(rng, precipitation),
        "station_lines": _lines(rng, stations),
        "region_station_lines": _lines(rng, region),
    }


_STATIONS = [
    (1, "Alfa", 58.4274, 14.826, "1950-01-01 00:00:00", "2013-07-02 23:59:59"),
    (2, "Old site", 61.0, 16.0, None, None),
    (2, " BJÖRKÖ ", 58.6, 15.1, "2013-02-30 00:00:00", "unknown"),
    (3, None, 67.85, 20.22, "2013-07-01", ""),
    (4, "Had a place", 60.0, 15.0, None, None),
    (4, "Lost it", None, 15.0, None, "2000-01-01 00:00:00"),
    (5, "Not a number", NAN, INF, None, None),
    (7, "Same spot", 58.4274, 14.826, None, None),
    (8, "Next door", 58.4289, 14.826, None, None),
    (9, "End of the chain", 58.4304, 14.826, None, None),
    (10, "Off the map", 95.0, 200.0, None, None),
    (11, "Date line west", -41.5, 179.9995, None, None),
    (12, "Date line east", -41.5, -179.9995, None, None),
    (13, "Pole", 90.0, -180.0, None, None),
    (40, "Temperate", -0.5, -0.5, None, None),
    (BIG_ID, "Big id", 55.0, 11.0, None, None),
    (None, "Nameless", 58.0, 14.0, None, None),
]
_REQUESTS = [
    (1, 58.4274, 14.826, "2013-11-05"),
    (2, 58.4274, 14.826, "2013-11-05"),
    (3, 67.0, 20.0, "2013-07-02"),
    (4, -58.4274, -165.174, "2016-02-29"),
    (5, 60.0, 15.0, "0001-01-01"),
    (6, None, 15.0, "2013-11-05"),
    (7, 60.0, NAN, "2013-11-05"),
    (8, 60.0, 15.0, "2013-02-30"),
    (9, 60.0, 15.0, None),
]
_EDGE_CASE_TEMPERATURES = [
    (3, "0001-01-01", "00:00:00", 26.0, "G"),
    (3, "1582-10-10", "12:00:00", 11.0, "G"),
    (6, "9999-12-31", "23:59:59", 12.0, "G"),
    (1, "2013-07-01\n", "12:00:00\n", 12.0, "G"),
    (40, None, None, 30.0, "G"),
    (40, "1969-12-31", "00:00:00", 0.1, "G"),
    (40, "1969-12-31", "12:00:00", 8.1, "G"),
    (40, "1970-01-01", "00:00:00", -0.0, "G"),
    (40, "1970-01-01", "00:00:00", 0.0, "G"),
    (40, "1970-01-01", "12:00:00", 8.1, "G"),
    (40, "1970-01-02", "12:00:00", None, "G"),
    (40, "1970-01-02", "12:00:01", NAN, "G"),
    (40, "1970-01-03", "12:00:00", 2.0, "G"),
]
_EDGE_CASE_PRECIPITATION = [
    (40, "1970-01-01", "06:00:00", 33.3, "G"),
    (40, "1970-01-01", "06:00:01", 33.4, "G"),
    (40, "1970-01-01", "12:00:00", 33.3, "G"),
    *[(40, "1969-12-30", "06:00:00", 0.1, "G")] * 10,
]
_SPAN_START_DATES = [
    "1949-12-28",
    "1959-12-29",
    "1992-12-29",
    "2012-02-25",
    "2012-06-27",
    "2012-12-28",
    "2013-06-27",
]
_SPAN_START_DATES += ["2013-10-31", "2013-12-28", "2014-12-28", "2016-12-28"]
_TIMES = [
    "00:00:00",
    "02:00:00",
    "06:00:00",
    "06:30:15",
    "12:00:00",
    "18:00:00",
    "23:59:59",
]


def _random_temperature(chance: random.Random, day: date) -> float:
    baseline = round(
        9
        - 14 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365)
        + chance.gauss(0, 3),
        1,
    )
    return (
        chance.choice([0.0, 10.0, 25.0, 30.0, baseline + 25, baseline + 0.123456])
        if chance.random() < 0.06
        else baseline
    )


def _random_precipitation(chance: random.Random, _: date) -> float:
    return chance.choice(
        [0.0] * 12 + [0.1, 0.2, 0.3, 0.7, 1.0, 4.4] * 4 + [100.0, 120.5, 200.0, -1.0]
    )


def _make_readings(chance: random.Random, generate_value) -> list[tuple]:
    def maybe_corrupt(valid_value, bad_values):
        return chance.choice(bad_values) if chance.random() < 0.06 else valid_value

    rows = []
    for station in (1, 1, 2, 3, 4, 5, 6, BIG_ID):
        for start in chance.sample(
            _SPAN_START_DATES, len(_SPAN_START_DATES) if station == 1 else 7
        ):
            for day in (
                date.fromisoformat(start) + timedelta(offset) for offset in range(8)
            ):
                for time in chance.sample(_TIMES, chance.randint(0, 5)):
                    key = (
                        maybe_corrupt(station, [None]),
                        maybe_corrupt(day.isoformat(), BAD_DATES),
                        maybe_corrupt(time, BAD_TIMES),
                    )
                    value = maybe_corrupt(
                        generate_value(chance, day), [None, NAN, INF, -INF]
                    )
                    rows += [
                        (*key, value, maybe_corrupt("G", ["Y", "g", "G ", "", None]))
                    ] * maybe_corrupt(1, [2, 3])
    chance.shuffle(rows)
    return rows


def _make_deliveries(chance: random.Random, archive: list[tuple]) -> list[tuple]:
    """Generate new readings and corrections, received at six-hour intervals spanning a daylight saving transition."""
    keys = [row[:3] for row in chance.sample(archive, 60)] + [
        row[:3] for row in _EDGE_CASE_TEMPERATURES[:3]
    ]
    keys += [
        (station, f"2018-03-2{day}", time)
        for station in (1, 2, 77)
        for day in range(3)
        for time in _TIMES[:3]
    ]
    rows = []
    for message_id in chance.sample(range(1000), 220):
        received_at = datetime(2018, 2, 20, 2, 30) + timedelta(
            hours=6 * chance.randrange(200)
        )
        received_at += timedelta(microseconds=chance.choice([0, 0, 0, 1]))
        value = chance.choice([None, NAN, INF] + [round(chance.uniform(-5, 20), 1)] * 9)
        rows += [
            (message_id, received_at, *chance.choice(keys), value, chance.choice("GY"))
        ] * chance.choice([1, 1, 2])
    return rows


def _lines(chance: random.Random, rows: list[tuple]) -> list[tuple]:
    """Serialize rows as raw lines, adding malformed ones, in files starting with a blank line, header or record."""
    files = {
        "blank first.csv": [""],
        "_header.csv": ["station;day;time;amount;flag"],
        "plain/ö.csv": [],
    }
    for row in rows:
        fields = ["" if value is None else str(value).strip("\n") for value in row]
        intact_line = ";".join(fields)
        malformed_lines = [
            "",
            "   ",
            "\t",
            ",".join(fields),
            ";".join(fields[: chance.randint(1, 4)]),
            ";".join([chance.choice(BAD_STATIONS), *fields[1:]]),
            ";".join([*fields[:3], chance.choice(BAD_NUMBERS), *fields[4:]]),
            f"00{intact_line};extra;fields",
            f'"{intact_line}',
            f"#{intact_line}",
        ]
        files[chance.choice(list(files))] += (
            [intact_line, chance.choice(malformed_lines)]
            if chance.random() < 0.2
            else [intact_line]
        )
    numbered_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return chance.sample(
        [(line_id, *line) for line_id, line in enumerate(numbered_lines)],
        len(numbered_lines),
    )
