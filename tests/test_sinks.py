"""Writers commit atomically and preserve existing data."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from isotherm.filesystem import FileSystem
from isotherm.sinks.folders import write_table
from isotherm.sinks.tables import KeyedTable, PartitionedTable
from isotherm.sinks.text import read_numbered_report, read_report, write_single_file
from isotherm.sources.literal import create_small_dataframe
from isotherm.workspace import (
    CHECKPOINT_SETTING,
    generate_unique_path,
    get_checkpoint_folder,
    shared_table,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    settings,
    snapshot_files,
    write_files,
)

SCHEMA = "key bigint, value string"


def inject_failure(df):
    """Append a row that raises an error, so that evaluation fails partway through."""
    return df.union(
        df.sparkSession.range(1).select(
            "id", F.raise_error("made-up failure").cast("string")
        )
    )


def test_single_file_preserves_order_across_partitions(spark, tmp_path):
    folder = str(tmp_path / "report")
    report = (
        spark.range(3000)
        .select((F.col("id") * 7 % 3000).alias("n"))
        .orderBy(F.desc("n"))
    )
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 12}
    with settings(
        spark,
        conf
        | {
            "spark.sql.files.maxRecordsPerFile": 100,
            "spark.sql.files.maxPartitionBytes": 1000,
        },
    ):
        write_single_file(report, folder)
        assert_same_rows(
            read_numbered_report(spark, folder, report.schema),
            enumerate(reversed(range(3000)), 1),
        )
    (data_file,) = list_data_files(folder)
    assert data_file.read_text().split() == [
        str(number) for number in reversed(range(3000))
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["report"]


def test_part_files_use_native_concat_when_supported(spark, tmp_path, monkeypatch):
    fs = FileSystem(
        spark, write_files(tmp_path / "_parts", a=["1"], b=[], c=["2", "3"])
    )
    # Without its checksum layer, the local file system supports the same concat call as HDFS.
    monkeypatch.setattr(fs, "_fs", fs._fs.getRawFileSystem())
    fs.concatenate(
        [str(part) for part in list_data_files(tmp_path / "_parts")],
        f"{tmp_path}/all.csv",
    )
    assert [(file.name, file.read_text()) for file in list_data_files(tmp_path)] == [
        ("all.csv", "1\n2\n3\n")
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, 0.1 + 0.2, " a;b "), (None, 1e-9, None), (2**62, None, "Ö")]]
)
def test_report_round_trips_exactly(spark, tmp_path, rows):
    report = create_small_dataframe(
        spark, rows, "id bigint, number double, name string"
    )
    write_single_file(report, str(tmp_path / "report"))
    assert len(list_data_files(tmp_path / "report")) == 1
    assert (
        read_report(spark, str(tmp_path / "report"), report.schema).collect()
        == report.collect()
    )


@pytest.mark.parametrize("write", [write_single_file, write_table])
def test_existing_folder_is_rejected_and_unchanged(spark, tmp_path, write):
    (tmp_path / "keep.txt").write_text("precious")
    files_before = snapshot_files(tmp_path)
    with pytest.raises(FileExistsError):
        write(spark.range(3), str(tmp_path))
    assert snapshot_files(tmp_path) == files_before


@pytest.mark.parametrize("write", [write_single_file, write_table])
def test_failed_write_leaves_no_data_files(spark, tmp_path, write):
    with pytest.raises(Exception, match="made-up failure"):
        write(
            inject_failure(create_small_dataframe(spark, [(1, "a")], SCHEMA)),
            str(tmp_path / "report"),
        )
    assert list_data_files(tmp_path) == []


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert not table.exists()
    assert table.read().collect() == []
    table.replace_all(
        create_small_dataframe(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], SCHEMA)
    )
    files_before = snapshot_files(tmp_path)

    table.replace_partitions(
        create_small_dataframe(spark, [(1, "x"), (2, "not listed")], SCHEMA), [(1,)]
    )
    table.replace_partitions(
        create_small_dataframe(spark, [(1, "y"), (4, "z")], SCHEMA), [(1,), (3,), (4,)]
    )
    assert_same_rows(table.read(), [(1, "y"), (2, "c"), (4, "z")])
    assert files_before.items() <= snapshot_files(tmp_path).items()
    assert table.obsolete_folders() == [f"{tmp_path}/version=2"]
    assert "PartitionFilters: [NOT" in get_physical_plan(table.read())


def test_upserts_keep_latest_value_and_are_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_upserts=2)
    expected = {}
    for rows in (
        [(1, "a"), (None, "b")],
        [(1, None), (2, "c")],
        [],
        [(None, "d")],
        [(2, "e")],
    ):
        assert_same_rows(
            table.upsert(create_small_dataframe(spark, rows, SCHEMA)), rows
        )
        expected.update(rows)
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(
        table.read(matching=create_small_dataframe(spark, [(2,), (9,)], "key bigint")),
        [(2, "e")],
    )
    assert len(table.obsolete_folders()) == 3
    assert not any(
        f"{folder}/" in file
        for folder in table.obsolete_folders()
        for file in table.read().inputFiles()
    )


def test_writer_sees_other_writers_commits_without_listing_versions(
    spark, tmp_path, monkeypatch
):
    first_writer, second_writer = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]) for _ in range(2)
    )
    first_writer.upsert(create_small_dataframe(spark, [(1, "a")], SCHEMA))
    second_writer.upsert(create_small_dataframe(spark, [(2, "b")], SCHEMA))
    monkeypatch.delattr(FileSystem, "names")
    first_writer.upsert(create_small_dataframe(spark, [(3, "c")], SCHEMA))
    assert_same_rows(second_writer.read(), [(1, "a"), (2, "b"), (3, "c")])


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace_all(create_small_dataframe(spark, [(1, "a")], SCHEMA))
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(
            inject_failure(create_small_dataframe(spark, [(1, "lost")], SCHEMA))
        )
    # Simulate a writer killed after writing its data but before writing its commit marker.
    create_small_dataframe(spark, [(1, "uncommitted")], SCHEMA).write.parquet(
        f"{tmp_path}/version=7"
    )
    assert_same_rows(table.read(), [(1, "a")])
    table.upsert(create_small_dataframe(spark, [(2, "b")], SCHEMA))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_intermediate_tables_use_checkpoint_folder_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "keep.txt").write_text("precious")
    stub_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: str(tmp_path)}, sparkContext=spark.sparkContext
    )
    get_checkpoint_folder(spark)
    assert generate_unique_path(stub_session, "purpose").startswith(
        f"{tmp_path}/purpose-"
    )

    with shared_table(spark.range(5)) as stored_df:
        files = [Path(name.removeprefix("file:")) for name in stored_df.inputFiles()]
        assert stored_df.count() == 5
        assert all(
            file.is_relative_to(get_checkpoint_folder(spark).removeprefix("file:"))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert (tmp_path / "keep.txt").exists()


def test_cluster_requires_configured_checkpoint_folder():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
