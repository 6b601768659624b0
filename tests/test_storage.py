from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from railtide.session import run_concurrently
from railtide.sources.day_table import DayPartitionedTable
from railtide.sources.snapshots import (
    compute_with_snapshot_fallback,
    read_snapshot,
    write_snapshot,
)
from railtide.sources.upsert_table import UpsertTable
from railtide.sources.workspace import (
    materialize,
    get_checkpoint_dir,
    temporary_results,
)


def day(day_of_month: int) -> date:
    return date(2025, 1, day_of_month)


def rows(spark, *pairs):
    return spark.createDataFrame(
        [(day(day_of_month), value) for day_of_month, value in pairs],
        "sold date, value int",
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted((row.sold.day, row.value) for row in df.collect())


def inject_failure(df):
    return df.withColumn(
        "value", F.expr("IF(value = 0, raise_error('stopped'), value)")
    )


def test_replace_days_overwrites_partitions_without_deleting_files(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), "sold")
    table.replace_days(rows(spark, (1, 1), (1, 1), (2, 2), (3, 3)))
    initial_files = set(tmp_path.rglob("*.parquet"))
    table.replace_days(rows(spark, (2, 20), (4, 40)), days=[day(2), day(3)])
    assert collect_sorted_rows(table.read()) == [(1, 1), (1, 1), (2, 20), (4, 40)]
    assert collect_sorted_rows(table.read(as_of=1)) == [(1, 1), (1, 1), (2, 2), (3, 3)]
    assert collect_sorted_rows(table.read([day(3), day(9)])) == []
    assert [Path(file).parent.name for file in table.read([day(2)]).inputFiles()] == [
        "day=2025-01-02"
    ]
    assert table.days_replaced(after=1) == {day(2), day(3), day(4)}
    assert table.expired_folders() == [
        f"{tmp_path}/version=1/day=2025-01-0{day_of_month}" for day_of_month in (2, 3)
    ]
    assert table.expired_folders(still_needed=[1]) == []
    assert initial_files < set(tmp_path.rglob("*.parquet"))


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), "sold")
    table.replace_days(rows(spark, (1, 1), (2, 2)))
    with pytest.raises(Exception, match="stopped"):
        table.replace_days(inject_failure(rows(spark, (1, 10), (2, 0))))
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2)]
    table.replace_days(rows(spark, (1, 10)))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 2)]


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["sold"], compact_after=3)
    for changes in ([(1, 1), (2, 2)], [(2, 20)], [], [(3, 3), (2, 21)], [(1, 10)]):
        table.upsert(rows(spark, *changes))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 21), (3, 3)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=5",
        "version=6",
    }
    assert [Path(folder).name for folder in table.expired_folders()] == [
        f"version={version}" for version in (4, 3, 2, 1)
    ]


def test_only_read_errors_fall_back_to_latest_snapshot(spark, tmp_path, caplog):
    path = str(tmp_path / "snapshots")
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, path)
    compute_with_snapshot_fallback(spark, path, lambda: rows(spark, (1, 1)), day(1))
    with pytest.raises(Exception, match="stopped"):
        compute_with_snapshot_fallback(
            spark, path, lambda: inject_failure(rows(spark, (1, 2), (2, 0))), day(2)
        )
    (tmp_path / "damaged.parquet").write_text("made-up damage in place of a table")
    corrupt_df = spark.read.schema("sold date, value int").parquet(
        str(tmp_path / "damaged.parquet")
    )
    assert collect_sorted_rows(
        compute_with_snapshot_fallback(spark, path, lambda: corrupt_df, day(2))
    ) == [(1, 1)]
    assert "lacks the days after 2025-01-01" in caplog.text


def test_cleanup_removes_only_temporary_results(spark, tmp_path):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    existing_df = materialize(rows(spark, (1, 1)), "kept")
    with temporary_results(spark):
        (temporary_df,) = run_concurrently(
            spark, lambda: materialize(existing_df, "temporary")
        )
        snapshot_df = write_snapshot(temporary_df, str(tmp_path))
    assert (
        exists_on_disk(existing_df)
        and exists_on_disk(snapshot_df)
        and not exists_on_disk(temporary_df)
    )


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
