"""Test atomic commits and partition pruning in TableSet."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from blocklag.sources.files import SharedPath
from blocklag.sources.schemas import Table
from blocklag.sources.store import open_store
from blocklag.sources.tableset import ConcurrentCommitError, TableSet, Write
from tests.support.build import DAY, US, T, make_dataframe
from tests.support.compare import collect_sorted_tuples

LEFT = Table("left_side", {"id": "bigint"})
RIGHT = Table("right_side", {"id": "bigint"})
DATED_TABLE = Table("dated", {"id": "bigint", "at": "timestamp"}, dated_by="at")


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet.open(spark, str(tmp_path / "a folder with spaces"))


def ids(df):
    return [row[0] for row in collect_sorted_tuples(df.select("id"))]


def test_failed_write_leaves_all_tables_unchanged(spark, tables):
    tables = tables.commit(Write(LEFT, spark.range(1)), Write(RIGHT, spark.range(1)))
    failing_df = spark.range(1).select(raise_error("out of luck").alias("id"))
    with pytest.raises(PySparkException, match="out of luck"):
        tables.commit(tables.replacing(LEFT, spark.range(5)), Write(RIGHT, failing_df))
    reopened = TableSet.open(spark, tables.location)
    assert (reopened.version, ids(reopened.read(LEFT)), ids(reopened.read(RIGHT))) == (
        1,
        [0],
        [0],
    )


def test_reads_use_snapshot_isolation(spark, tables):
    v1_tables = tables.commit(Write(LEFT, spark.range(2)))
    v1_df = v1_tables.read(LEFT)
    v1_tables.commit(v1_tables.replacing(LEFT, spark.range(7, 8)))
    assert (
        ids(v1_df)
        == ids(TableSet.open(spark, tables.location, version=1).read(LEFT))
        == [0, 1]
    )
    assert ids(TableSet.open(spark, tables.location).read(LEFT)) == [7]


def test_commit_from_stale_snapshot_is_rejected(spark, tables):
    tables.commit(Write(LEFT, spark.range(1)))
    with pytest.raises(ConcurrentCommitError):
        tables.commit(Write(LEFT, spark.range(5, 6)))
    assert ids(TableSet.open(spark, tables.location).read(LEFT)) == [0]


def test_commit_is_rejected_on_conflict_at_final_rename(spark, tables, monkeypatch):
    original_move_to = SharedPath.move_to

    def move_after_concurrent_commit(source, target):
        monkeypatch.undo()
        tables.commit(Write(LEFT, spark.range(1)))
        original_move_to(source, target)

    monkeypatch.setattr(SharedPath, "move_to", move_after_concurrent_commit)
    with pytest.raises(ConcurrentCommitError):
        tables.commit(Write(LEFT, spark.range(5, 6)))
    assert ids(TableSet.open(spark, tables.location).read(LEFT)) == [0]


def test_maintenance_commit_tolerates_concurrent_append_but_not_rewrite(spark, tables):
    stale_tables = tables.commit(Write(LEFT, spark.range(1)))
    stale_tables.marked("stream", 7).commit(Write(LEFT, spark.range(1, 2)))
    rewritten_tables = stale_tables.commit(
        stale_tables.replacing(LEFT, spark.range(5, 6)), despite_appends=True
    )
    assert (
        rewritten_tables.version,
        rewritten_tables.marks,
        ids(rewritten_tables.read(LEFT)),
    ) == (3, {"stream": 7}, [1, 5])
    with pytest.raises(ConcurrentCommitError):
        stale_tables.commit(
            stale_tables.replacing(LEFT, spark.range(8, 9)), despite_appends=True
        )


def test_open_returns_latest_version_and_marks(spark, tables):
    for version in range(1, 12):
        tables = tables.marked("progress", version).commit()
        reopened = TableSet.open(spark, tables.location)
        assert (reopened.version, reopened.marks) == (version, {"progress": version})


def test_time_range_read_prunes_date_partitions(spark, tables):
    df = make_dataframe(
        spark, DATED_TABLE, [(1, T - DAY), (2, T - US), (3, T), (4, T + DAY), (5, None)]
    ).coalesce(1)
    tables = tables.commit(Write(DATED_TABLE, df))
    assert ids(tables.read(DATED_TABLE)) == [1, 2, 3, 4, 5]
    assert ids(tables.read(DATED_TABLE, T - US, T)) == [2, 3]
    assert (
        len(tables.read(DATED_TABLE, T, T).inputFiles())
        < len(tables.read(DATED_TABLE, T - US, T).inputFiles())
        < 4
    )


def test_single_write_routes_rows_to_multiple_tables(spark, tables):
    df = make_dataframe(spark, DATED_TABLE, [(1, T), (2, T), (3, T - DAY), (4, None)])
    tables = tables.commit(
        Write(LEFT, df, diverts={RIGHT: col("id") == 2, DATED_TABLE: col("id") > 1})
    )
    assert [ids(tables.read(table)) for table in (LEFT, RIGHT, DATED_TABLE)] == [
        [1],
        [2],
        [3, 4],
    ]
    assert [folder.period for folder in tables.folders(DATED_TABLE)] == [
        "2024-01-30",
        None,
    ]


def test_rewrite_preserves_unaffected_folders_and_external_files(
    spark, tables, tmp_path
):
    external_path = str(tmp_path / "original")
    spark.range(10).write.parquet(external_path)
    tables = tables.adopting(LEFT, external_path).commit(
        Write(LEFT, spark.range(10, 12)), Write(LEFT, spark.range(12, 14))
    )
    external_folder, rewritten_folder, unaffected_folder = tables.folders(LEFT)

    def delete_by_id(snapshot, row_id):
        matches_id = col("id") == row_id
        return snapshot.commit(
            *snapshot.rewriting(
                LEFT,
                lambda df: df.filter(matches_id),
                lambda df: df.filter(~matches_id),
            )
        )

    tables = delete_by_id(tables, 10)
    assert tables.folders(LEFT)[:2] == [external_folder, unaffected_folder]
    tables = delete_by_id(delete_by_id(tables, 3), 99)
    assert tables.folders(LEFT)[0] == unaffected_folder
    assert ids(tables.read(LEFT)) == [
        row_id for row_id in range(14) if row_id not in (3, 10)
    ]
    assert ids(spark.read.parquet(external_path)) == list(range(10))
    assert tables.retired_since(1) == [f"{tables.location}/{rewritten_folder.path}"]
    assert tables.retired_since(2) == []


def test_compaction_reduces_folder_count_and_preserves_rows(spark, tables):
    for row_id in range(9):
        tables = tables.commit(Write(LEFT, spark.range(row_id, row_id + 1)))
        while compaction_writes := tables.merging(LEFT, fan_in=3):
            tables = tables.commit(*compaction_writes)
    assert [folder.merges for folder in tables.folders(LEFT)] == [2]
    assert ids(tables.read(LEFT)) == list(range(9))


def test_open_store_raises_for_missing_store(spark, location):
    with pytest.raises(FileNotFoundError):
        open_store(spark, location)
