import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tiffin import folders
from tiffin.sources.warehouse import Warehouse


def make_daily_df(spark, *rows):
    return spark.createDataFrame(rows, "day int, value string")


def values(df) -> list[str]:
    return sorted(row.value for row in df.collect())


def publish(warehouse, *rows, partitions=None):
    with warehouse.next_release(new_run=True) as draft:
        draft.overwrite_days(
            "t", make_daily_df(warehouse.spark, *rows), "day", partitions
        )


def test_overwrite_replaces_or_clears_only_listed_partitions(warehouse):
    publish(warehouse, (1, "a"), (2, "b"), (3, "c"), (None, "d"))
    before = warehouse.current()
    publish(warehouse, (2, "B"), (None, "D"), partitions=[2, 3, None])

    after = warehouse.current()
    assert values(after.table("t")) == ["B", "D", "a"]
    assert values(after.table("t", [None, 3])) == ["D"]
    assert set(after.rewritten_since(before, "t")) == {2, 3, None}


def test_rows_outside_overwritten_partitions_are_appended(warehouse):
    publish(warehouse, (1, "a"), (2, "b"))
    publish(warehouse, (1, "c"), (2, "d"), partitions=[2])
    assert values(warehouse.table("t")) == ["a", "c", "d"]


def test_time_travel_reads_earlier_runs(warehouse):
    for value in "abc":
        publish(warehouse, (1, value))
    assert [values(warehouse.as_of(run).table("t")) for run in (1, 2, 9)] == [
        ["a"],
        ["b"],
        ["c"],
    ]
    with pytest.raises(LookupError, match="no table t"):
        warehouse.as_of(0).table("t")


def test_partial_write_is_not_visible_after_failure(spark, warehouse):
    publish(warehouse, (1, "old"))
    # Inject a failure in the last row of the second write.
    value = when(col("id") < 99, "new").otherwise(raise_error("disk on fire"))
    with pytest.raises(PySparkException), warehouse.next_release(new_run=True) as draft:
        draft.overwrite_days("t", make_daily_df(spark, (1, "new")), "day")
        draft.overwrite("u", spark.range(100).select(value.alias("value")))

    release = Warehouse(spark, warehouse.root).current()
    assert (
        values(release.table("t")) == ["old"]
        and not release.has("u")
        and release.run_no == 1
    )
    publish(warehouse, (2, "retried"))
    assert values(warehouse.table("t")) == ["retried"]


def test_appended_rows_include_run_number(spark, warehouse):
    for rows in [(1, "a")], [], [(1, "c")]:
        with warehouse.next_release(new_run=True) as draft:
            draft.append("t", make_daily_df(spark, *rows))
        assert draft.written == {"t": {"rows": len(rows)}}
    assert sorted(warehouse.table("t").collect()) == [(1, "a", 1), (1, "c", 3)]


def test_compaction_limits_folder_count_and_preserves_run_numbers(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tiffin.sources.warehouse.MOST_SMALL_WRITES", 2)
    for value in "abcd":
        with warehouse.next_release(new_run=True) as draft:
            draft.append("t", make_daily_df(spark, (1, value)))
    assert len(draft.tables["t"]["folders"]) == 2
    assert [row.run_no for row in sorted(warehouse.table("t").collect())] == [
        1,
        2,
        3,
        4,
    ]


def test_compaction_limits_folder_count_and_skips_large_folder(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tiffin.sources.warehouse.MOST_SMALL_WRITES", 4)
    folder_history = []
    for row_count in [10_000] + [1] * 11:
        with warehouse.next_release(new_run=True) as draft:
            draft.append("t", spark.range(0, row_count, numPartitions=1))
        folder_history.append(draft.tables["t"]["folders"])
    assert (
        max(map(len, folder_history)) == 4
        and folder_history[0][0] in folder_history[-1]
    )
    assert Warehouse(spark, warehouse.root).current().number == 12
    assert sorted(row.run_no for row in draft.appended_since("t", 8).collect()) == [
        *range(8, 13)
    ]


def test_draft_without_writes_is_not_published(warehouse):
    with warehouse.next_release(new_run=True):
        pass
    assert warehouse.current().number == 0


def test_concurrent_write_conflict_rejects_second_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.next_release() as stale_draft:
        stale_draft.overwrite("t", make_daily_df(spark, (1, "slow")))
        publish(warehouse, (1, "fast"))
    assert values(warehouse.table("t")) == ["fast"]


def test_deleting_unused_folders_preserves_retained_runs(warehouse):
    publish(warehouse, (1, "a"), (2, "b"))
    publish(warehouse, (2, "c"), partitions=[2])
    publish(warehouse, (2, "d"), partitions=[2])

    (unused_folder,) = warehouse.unused_folders(keep_from_run=2)
    shutil.rmtree(unused_folder.removeprefix("file:"))
    assert [values(warehouse.as_of(run).table("t")) for run in (2, 3)] == [
        ["a", "c"],
        ["a", "d"],
    ]


def test_views_reflect_latest_release(spark, warehouse):
    warehouse = Warehouse(spark, warehouse.root, namespace="kitchen")
    publish(warehouse)
    assert spark.table("kitchen.t").dtypes == [("day", "int"), ("value", "string")]
    publish(warehouse, (1, "a"), (None, "b"))
    publish(warehouse, (1, "c"), partitions=[1])
    assert set(spark.table("kitchen.t").collect()) == {(1, "c"), (None, "b")}


def test_scratch_folder_is_created_in_shared_checkpoint_folder(spark):
    scratch_folder = folders.create_scratch_folder(spark, "test")
    checkpoint_folder = spark.conf.get(
        folders.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_folder).parent == Path(checkpoint_folder)


def test_temporary_folder_is_deleted_on_exit(spark):
    with folders.temporary_folder(spark, "test") as folder:
        folders.create_text(spark, f"{folder}/note.txt", "kept until here")
    assert not folders.exists(spark, folder)
