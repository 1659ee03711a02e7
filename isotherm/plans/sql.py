"""DuckDB SQL fragments shared by the plans' queries."""


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _parse_if_matches(text: str, pattern: str, parse_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parse_expr} END"


def parse_station_id(text: str) -> str:
    return _parse_if_matches(text, "[0-9]{1,18}", f"TRY_CAST({text} AS BIGINT)")


def parse_decimal(text: str) -> str:
    return _parse_if_matches(
        text, r"-?[0-9]+(\.[0-9]+)?", f"TRY_CAST({text} AS DOUBLE)"
    )


def parse_date_label(text: str) -> str:
    return _parse_if_matches(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", text)


def date(text: str) -> str:
    return f"CASE WHEN {text} NOT LIKE '0000%' THEN TRY_CAST({parse_date_label(text)} AS DATE) END"


def second(text: str) -> str:
    return _parse_if_matches(
        text,
        "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
        f"epoch(TRY_CAST({text} AS TIME))::INT",
    )


def km(lat1: str, lon1: str, lat2: str = "58.4274", lon2: str = "14.826") -> str:
    return f"""2 * 6367 * asin(sqrt(least(1, abs(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def day_gap(target_date: str = "DATE '2013-11-05'") -> str:
    offset_days = f"((({target_date} - obs_date) % 365 + 365) % 365)"
    return f"least({offset_days}, 365 - {offset_days})"


def hour_gap(hour: str = "target_hour") -> str:
    return f"(least(abs({hour} * 3600 - obs_sec), 86400 - abs({hour} * 3600 - obs_sec)) / 3600)"


def gaussian_kernel(distance: str, bandwidth: object) -> str:
    return f"exp(-pow({distance} / {bandwidth}, 2))"


def readings(table: str, value_col: str) -> str:
    """Build a readings subquery that nulls invalid fields and preserves the raw strings in date_text and obs_time."""
    return f"""(
    SELECT *, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
           epoch(obs_date)::BIGINT + obs_sec AS moment
    FROM (SELECT * REPLACE ({date("r.obs_date")} AS obs_date, {finite(f"r.{value_col}")} AS {value_col}),
                 r.obs_date AS date_text, {parse_date_label("r.obs_date")} AS date_label, {second("obs_time")} AS obs_sec
          FROM {table} r))"""


def entries(*columns: str) -> str:
    """Build a subquery that selects each station's latest register entry."""
    return f"""(
    SELECT station_id, {", ".join(columns)} FROM stations WHERE station_id IS NOT NULL
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY station_id))"""


def split_lines(table: str) -> str:
    """Build a subquery that splits each semicolon-delimited line into the list column ``f``."""
    return f"(SELECT *, string_split(line_text, ';') AS f FROM {table})"


def parse_reading_lines(table: str, value_col: str) -> str:
    return f"""(
    SELECT *, {parse_station_id("f[1]")} AS station_id, {date("f[2]")} AS obs_date, {parse_date_label("f[2]")} AS date_label,
           {second("f[3]")} AS obs_sec, {parse_decimal("f[4]")} AS {value_col}, nullif(f[5], '') AS quality
    FROM {split_lines(table)})"""


TEMPERATURES = readings("temperature_readings", "temp_c")
PRECIPITATION = readings("precipitation_readings", "precip_mm")
DELIVERIES = readings("temperature_deliveries", "temp_c")

_HAS_STATION_AND_DAY = "station_id IS NOT NULL AND obs_date IS NOT NULL"
STATION_TEMPERATURES = (
    f"(FROM {TEMPERATURES} WHERE {_HAS_STATION_AND_DAY} AND temp_c IS NOT NULL)"
)
STATION_PRECIPITATION = (
    f"(FROM {PRECIPITATION} WHERE {_HAS_STATION_AND_DAY} AND precip_mm IS NOT NULL)"
)
ALL_MEASUREMENTS = f"""(
    SELECT 'temperature' AS measure, * RENAME (temp_c AS value) FROM {TEMPERATURES}
    UNION ALL SELECT 'precipitation', * FROM {PRECIPITATION})"""
MONTHLY_MEANS = f"""(
    SELECT station_id, year, month, count(*) AS n_readings, avg(temp_c) AS mean_temp_c
    FROM {STATION_TEMPERATURES} GROUP BY ALL)"""
LATEST_MESSAGES = f"""(
    FROM {DELIVERIES} WHERE station_id IS NOT NULL AND moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, moment ORDER BY message_id DESC) = 1)"""

COORDINATES = entries(
    f"{finite('latitude')} AS latitude", f"{finite('longitude')} AS longitude"
)
STATIONS_WITH_COORDINATES = f"(SELECT *, {km('latitude', 'longitude')} AS km FROM {COORDINATES} WHERE latitude + longitude IS NOT NULL)"
STATIONS_WITH_VALID_COORDINATES = (
    f"(FROM {COORDINATES} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"
)
IN_REGION = "station_id IN (SELECT station_id FROM region_stations)"

USABLE_READINGS = f"(FROM {STATION_TEMPERATURES} JOIN {STATIONS_WITH_COORDINATES} USING (station_id) WHERE obs_sec IS NOT NULL)"
HISTORY = f"(FROM {USABLE_READINGS} WHERE obs_date < DATE '2013-11-05')"
HOURS = "(SELECT unnest([0, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4]) AS target_hour)"
K_DATE = gaussian_kernel(day_gap(), 20)
K_DIST = gaussian_kernel("km", 1000)
K_TIME = gaussian_kernel(hour_gap(), 4)
IN_RANKING_PERIOD = "obs_date > DATE '1950-01-01' AND obs_date < DATE '2014-01-01'"


def forecast_aggregates(k_date: str = K_DATE, k_dist: str = K_DIST) -> str:
    """Build the weighted-mean aggregates sum_c and product_c over readings joined to their forecast target."""
    sum_weight = f"({k_date} + {k_dist} + {K_TIME})"
    product_weight = f"({k_date} * {k_dist} * {K_TIME})"
    return f"""sum({sum_weight} * temp_c) / nullif(sum({sum_weight}), 0) AS sum_c,
        sum({product_weight} * temp_c) / nullif(sum({product_weight}), 0) AS product_c"""
