"""Tests that warehouse writes are atomic and that merges rewrite only the affected files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.errors import ConcurrentWriteError, JobError
from passata.filesystem import FileSystem
from passata.operators import merge
from passata.scratch import (
    materialize,
    new_scratch_path,
    get_shared_dir,
    short_lived_scratch,
)
from passata.sinks.upserts import insert_missing, reload_into, upsert_into
from passata.sources.warehouse import Warehouse
from tests.brute_force import loads
from tests.support import Dataset, assert_rows_equal


def headers(spark, ids, status):
    return spark.createDataFrame(
        [(submission_id, status) for submission_id in ids],
        "submission_id bigint, status string",
    )


def read_statuses(warehouse):
    return dict(
        warehouse.read("staged_submissions").select("submission_id", "status").collect()
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 5)),
    st.dictionaries(st.integers(0, 7), st.none() | st.integers(0, 9)),
)
def test_upsert_replaces_all_rows_of_a_key_and_is_idempotent(
    spark, old_keys, new_values
):
    old_rows = [{"key": key, "value": -1, "note": f"note {key}"} for key in old_keys]
    new_rows = [{"key": key, "value": value} for key, value in new_values.items()]
    source_df = spark.createDataFrame(new_rows, "key int, value int")
    merged_df = merge.upsert(
        spark.createDataFrame(old_rows, "key int, value int, note string"),
        source_df,
        source_df.select("key"),
    )
    assert_rows_equal(merged_df, loads.upsert(old_rows, new_rows, "key"))
    rerun_df = merge.upsert(
        merged_df.drop(merge.ACTION_COL), source_df, source_df.select("key")
    )
    assert_rows_equal(
        rerun_df.drop(merge.ACTION_COL), loads.upsert(old_rows, new_rows, "key")
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    landing, output = Dataset(tmp_path / "in 100% é"), str(tmp_path / "out #1")
    for start_id in range(0, 120, 10):
        landing.land(
            staged_submissions=[
                {"submission_id": start_id + offset, "status": "old"}
                for offset in range(10)
            ]
        )
    warehouse = Warehouse(spark, landing.folder, output)
    original_files = set(warehouse.read("staged_submissions").inputFiles())

    result = upsert_into(
        warehouse,
        "staged_submissions",
        headers(spark, [0, 55, 500], "new"),
        ["submission_id"],
    )
    assert result.counts == {"UPDATE": 2, "INSERT": 1}
    assert (result.rewritten.count(), result.table.count()) == (21, 121)
    assert (
        len(original_files & set(warehouse.read("staged_submissions").inputFiles()))
        == 10
    )

    reopened = Warehouse(spark, landing.folder, output)
    upsert_into(
        reopened,
        "staged_submissions",
        headers(spark, [55, 119], "newer"),
        ["submission_id"],
    )
    assert read_statuses(reopened) == {
        **dict.fromkeys(range(120), "old"),
        0: "new",
        500: "new",
        55: "newer",
        119: "newer",
    }
    assert reopened.read("staged_submissions").count() == 121


def test_upsert_preserves_partition_column(spark, landing, output):
    df = spark.range(24).select(
        F.col("id").alias("submission_id"), (F.col("id") % 12).alias("form_id")
    )
    df.write.partitionBy("form_id").parquet(
        f"{landing.folder}/staged_submissions.parquet"
    )
    warehouse = Warehouse(spark, landing.folder, output)
    upsert_into(
        warehouse, "staged_submissions", headers(spark, [5], "new"), ["submission_id"]
    )
    assert (
        sorted(warehouse.read("staged_submissions").select(df.columns).collect())
        == df.collect()
    )


def test_reload_deletes_key_without_source_rows(spark, landing, output):
    landing.land(
        staged_responses=[
            {"response_id": 7, "submission_id": submission_id, "form_id": 1}
            for submission_id in (1, 1, 2)
        ]
    )
    warehouse = Warehouse(spark, landing.folder, output)
    empty_df = warehouse.read("staged_responses").limit(0)
    result = reload_into(
        warehouse,
        "staged_responses",
        empty_df,
        headers(spark, [1], "").select("submission_id"),
    )
    assert (
        result.replaced.count(),
        [row.submission_id for row in result.table.collect()],
    ) == (2, [2])


def test_insert_missing_writes_no_files_when_all_keys_exist(spark, landing, output):
    warehouse = Warehouse(spark, landing.folder, output)
    inserted_counts = [
        insert_missing(warehouse, "numbers", spark.range(size), ["id"]).count()
        for size in (3, 2, 5)
    ]
    assert (inserted_counts, len(warehouse.paths("numbers"))) == ([3, 0, 2], 2)


def test_failed_transaction_commits_nothing(spark, landing, output):
    landing.land(staged_submissions=[{"submission_id": 1, "status": "old"}])
    warehouse = Warehouse(spark, landing.folder, output)
    with pytest.raises(PySparkException, match="disk full"), warehouse.atomically():
        upsert_into(
            warehouse,
            "staged_submissions",
            headers(spark, [1, 2], "new"),
            ["submission_id"],
        )
        warehouse.replace(
            "other",
            spark.range(1).select(
                F.raise_error("disk full").cast("int").alias("value")
            ),
        )
    assert (
        read_statuses(warehouse)
        == read_statuses(Warehouse(spark, landing.folder, output))
        == {1: "old"}
    )


def test_reads_have_snapshot_isolation(spark, landing, output):
    warehouse = Warehouse(spark, landing.folder, output)
    warehouse.replace("numbers", spark.range(3))
    snapshot_df = warehouse.read("numbers")
    warehouse.replace("numbers", spark.range(5))
    assert (snapshot_df.count(), warehouse.read("numbers").count()) == (3, 5)


def test_second_concurrent_write_to_same_table_fails(spark, landing, output):
    first, second = (Warehouse(spark, landing.folder, output) for _ in range(2))
    first.append("numbers", spark.range(3))
    with pytest.raises(ConcurrentWriteError):
        second.append("numbers", spark.range(5))
    assert Warehouse(spark, landing.folder, output).read("numbers").count() == 3


def test_jobs_writing_different_tables_can_share_output_dir(spark, landing, output):
    first, second = (Warehouse(spark, landing.folder, output) for _ in range(2))
    for _ in range(2):
        first.append("few", spark.range(1))
        second.append("many", spark.range(5))
    warehouse = Warehouse(spark, landing.folder, output)
    assert (warehouse.read("few").count(), warehouse.read("many").count()) == (2, 10)


def test_only_maintained_tables_may_be_missing(spark, landing):
    warehouse = Warehouse(spark, landing.folder)
    assert warehouse.read("staged_responses").count() == 0
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        warehouse.read("submission_pages")
    with pytest.raises(JobError, match="does not exist"):
        Warehouse(spark, f"{landing.folder}-misspelt")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in file


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert not any(FileSystem(spark).exists(file) for file in files)
    assert outer_df.count() == 3


def test_shared_dir_falls_back_to_warehouse_dir_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///tables/"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///tables"


def test_output_dir_defaults_to_application_scratch_dir(spark, landing):
    assert (
        Path(Warehouse(spark, landing.folder).output_dir).parent.name
        == Path(new_scratch_path(spark)).parent.name
    )
