"""Infer the column types of files without a schema by scanning all their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import fields
from isotherm.sources.files import read_lines
from isotherm.sources.layouts import Field, parse_lines, drop_blank_lines

VALUE_TYPES = ("integer", "decimal", "date", "text")
_PARSERS = {
    "bigint": fields.to_integer,
    "double": fields.to_decimal,
    "date": fields.to_date,
    "string": fields.to_text,
}


def profile_fields(
    lines: DataFrame, n_fields: int, min_share: float = 1.0
) -> DataFrame:
    """Return value counts by type and the narrowest matching ``inferred_type`` for each 1-based ``field_no``.

    A value is counted under its first match in :data:`VALUE_TYPES`, and blanks are ignored. A type matches a field if
    at least ``min_share`` of the values can be parsed as that type; the counts show how many cannot.
    """
    type_codes = parse_lines(
        lines,
        [
            Field(position, f"kind{position + 1}", _classify_value)
            for position in range(n_fields)
        ],
    )

    def build_counts_sql(field_no: int) -> str:
        count_exprs = ", ".join(
            f"count_if(kind{field_no} = {code}) AS n_{value_type}"
            for code, value_type in enumerate(VALUE_TYPES)
        )
        return f"struct({field_no} AS field_no, {count_exprs})"

    profile = type_codes.selectExpr(
        f"array({', '.join(map(build_counts_sql, range(1, n_fields + 1)))}) AS profile"
    )
    min_count = F.greatest(
        F.expr("n_integer + n_decimal + n_date + n_text") * min_share, F.lit(1.0)
    )
    inferred_type = (
        F.when(F.col("n_integer") >= min_count, "bigint")
        .when(F.col("n_integer") + F.col("n_decimal") >= min_count, "double")
        .when(F.col("n_date") >= min_count, "date")
        .otherwise("string")
    )
    return profile.select(F.inline("profile")).withColumn(
        "inferred_type", inferred_type
    )


def read_inferred(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    *,
    header: bool = False,
    min_share: float = 1.0,
) -> DataFrame:
    """Read files with the types that :func:`profile_fields` infers, naming the columns by position.

    By default a type is widened until it fits every value, so only blank fields become null. With ``min_share``
    below 1, a few malformed values become null instead of widening the whole column to string. Times of day remain
    strings, so the result does not depend on the run date.
    """
    lines = drop_blank_lines(read_lines(spark, path, header=header))
    profile = sorted(profile_fields(lines, len(column_names), min_share).collect())
    layout = [
        Field(row.field_no - 1, name, _PARSERS[row.inferred_type])
        for row, name in zip(profile, column_names)
    ]
    return parse_lines(lines, layout)


def _classify_value(text: str) -> Column:
    return (
        F.when(fields.is_integer(text), VALUE_TYPES.index("integer"))
        .when(fields.is_decimal(text), VALUE_TYPES.index("decimal"))
        .when(fields.is_date(text), VALUE_TYPES.index("date"))
        .when(~fields.is_blank(text), VALUE_TYPES.index("text"))
    )
