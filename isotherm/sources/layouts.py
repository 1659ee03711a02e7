"""Declared schemas for raw station files: the position, name and type of each column.

Lines are split at every semicolon, with no trimming or quote handling. A missing or malformed field becomes null
and leaves the rest of its line intact; fields that are not in the layout are ignored.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import fields
from isotherm.functions.expressions import with_pushdown_barrier

SEPARATOR = ";"


class Field(NamedTuple):
    position: int
    name: str
    parse: Callable[[str], Column] = fields.to_text


Layout = Sequence[Field]

_STATION = Field(0, "station_id", fields.to_station)
_COORDINATES = (
    Field(3, "latitude", fields.to_decimal),
    Field(4, "longitude", fields.to_decimal),
)


def typed_reading_layout(value_col: str) -> Layout:
    return (
        _STATION,
        Field(1, "obs_date", fields.to_date),
        Field(2, "obs_sec", fields.to_second_of_day),
        Field(3, value_col, fields.to_decimal),
        Field(4, "quality"),
    )


def labelled_reading_layout(value_col: str) -> Layout:
    """Return a layout of station, date and value only. The date remains a string, without calendar validation."""
    return (
        _STATION,
        Field(1, "obs_date", fields.to_date_label),
        Field(3, value_col, fields.to_decimal),
    )


TEMPERATURES = typed_reading_layout("temp_c")
PRECIPITATION = typed_reading_layout("precip_mm")
STATION_IDS = (_STATION,)
STATION_COORDINATES = (_STATION, *_COORDINATES)
STATIONS = (
    _STATION,
    Field(1, "station_name"),
    Field(2, "measurement_height", fields.to_decimal),
    *_COORDINATES,
    Field(5, "readings_from"),
    Field(6, "readings_to"),
    Field(7, "elevation", fields.to_decimal),
)


def parse_lines(
    lines: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line_text``, returning one row per line with the ``keep`` columns followed by the ``layout`` columns."""
    tokens = F.split(
        "line_text", SEPARATOR, max(field.position for field in layout) + 2
    )
    raw_fields = lines.select(*keep, tokens.alias("_pieces")).select(
        *keep, *(F.get("_pieces", field.position).alias(field.name) for field in layout)
    )
    record = F.struct(*(field.parse(field.name).alias(field.name) for field in layout))
    return raw_fields.select(
        *keep, with_pushdown_barrier(record).alias("_record")
    ).select(*keep, "_record.*")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~fields.is_blank("line_text"))
