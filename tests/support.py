"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isotherm.sources.literal import create_small_dataframe
from isotherm.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": "int64",
    "double": "float64",
    "string": "string",
    "timestamp_ntz": "timestamp[us]",
}


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named table."""
    return create_small_dataframe(spark, rows, SCHEMAS[table_name])


def make_register_rows(locations: Iterable[Sequence]) -> list[tuple]:
    """Build sequentially numbered station register rows from ``(station_id, latitude, longitude)`` tuples."""
    return [
        (entry_no, station, None, 2.0, lat, lon, None, None, 0.0)
        for entry_no, (station, lat, lon) in enumerate(locations)
    ]


def make_register(spark: SparkSession, locations: Iterable[Sequence]) -> DataFrame:
    return table(spark, "stations", make_register_rows(locations))


def write_rows(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    arrays = {
        column: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (column, data_type) in enumerate(columns)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_network(directory: Path, **tables: Sequence[Sequence]) -> str:
    """Write every network table to ``directory`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def write_files(directory: Path, **files: Sequence[str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def list_data_files(directory: Path | str) -> list[Path]:
    """List the entries in ``directory``, excluding the hidden and metadata files that readers ignore."""
    return sorted(
        path
        for path in Path(directory).iterdir()
        if not path.name.startswith((".", "_"))
    )


def snapshot_files(directory: Path | str) -> dict[str, tuple[int, bytes]]:
    """Return the modification time and contents of every file under ``directory``, keyed by path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(
    actual, expected, *, tolerance: float = 1e-9, ordered: bool = False
) -> None:
    """Assert that rows are equal as multisets, or as lists if ``ordered``, comparing floats within ``tolerance``."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _approx_equal(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_same_rows(actual, expected, tolerance=tolerance)


def get_physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain()
    return stdout.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _approx_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values first, so floating-point noise can only swap otherwise equal rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 1.234e-7:.6f}" for value in row if isinstance(value, float)
    ]
