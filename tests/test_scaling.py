"""Tests for properties that only matter at cluster scale, such as skew handling and predicate pushdown."""

import contextlib
import io
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from passata import examples
from passata.operators import crawls, joins, responses
from passata.operators.components import connected_components
from passata.operators.dedupe import keep_max_per_key, top_n_per_key
from passata.operators.joins import semi_join, join_lookup, prune_to_batch_keys
from passata.operators.registry import FormSet
from passata.operators.sequences import OrderedGroups
from passata.plans import fact_tables, facts, landing, nightly
from passata.scratch import materialize
from passata.sinks.upserts import upsert_into
from passata.sources import details
from passata.sources.warehouse import Warehouse
from passata.streaming.runner import StreamSettings
from passata.streaming.submissions import (
    stream_list_detail_match,
    stream_submission_upsert,
)
from tests.support import Dataset, assert_rows_equal, collect_rows

# Lower the thresholds so that Spark plans a few megabytes of data as it would terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with LARGE_SCALE_CONF applied to the session."""
    original_conf = {name: spark.conf.get(name) for name in LARGE_SCALE_CONF}
    for name, value in LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    yield spark.range(120_000, numPartitions=8).select(
        "id", key.alias("key"), F.xxhash64("id").alias("noise")
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def get_plan(df, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_executed_plan(df, mode="simple"):
    df.collect()
    return get_plan(df, mode).split("== Initial Plan ==")[0]


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def test_join_to_own_aggregate_uses_skew_join(skewed):
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("noise"), F.max("count"))
    )


def test_dedupe_after_skewed_semi_join_applies_partial_group_limit(skewed):
    plan = get_executed_plan(
        keep_max_per_key(
            semi_join(skewed, skewed.filter("id < 500"), "key"), ["key"], ["noise"]
        )
    )
    assert "skew=true" in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("slicing", ["by_position", "by_range"])
def test_running_aggregates_match_window_without_partition_skew(skewed, slicing):
    if slicing == "by_position":
        groups = OrderedGroups.by_position(skewed, ["key"], "id", width=1000)
    else:
        groups = OrderedGroups.by_range(skewed, ["key"], ["id"])
    amount = F.col("noise") % 7
    sparse_value = F.when(F.col("id") % 9001 == 0, F.col("noise"))
    result = groups.with_sum_before("total", amount).with_last_before(
        "last", sparse_value
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*",
        F.zeroifnull(F.sum(amount).over(window)),
        F.last(sparse_value, True).over(window),
    )
    assert sorted(
        result.rows.select(*skewed.columns, "total", "last").collect()
    ) == sorted(expected.collect())
    assert (
        largest_partition_fraction(
            result.sliced.withColumn("task", F.struct("key", "_slice"))
        )
        < 0.2
    )


def test_long_crawl_with_cycle_is_fully_traversed(spark):
    page_count = 700
    links_df = spark.range(page_count).select(
        F.lit(1).alias("crawl_id"),
        F.col("id").cast("string").alias("url"),
        F.when(F.col("id") < page_count - 1, F.col("id") + 1)
        .otherwise(300)
        .cast("string")
        .alias("next_url"),
    )
    expected = [
        {"crawl_id": 1, "url": str(page), "page_position": page - 4}
        for page in range(5, page_count)
    ]
    assert_rows_equal(
        crawls.compute_page_positions(materialize(links_df), start_url="5"), expected
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = spark.range(200).select(
        F.col("id") * 37 % 201, (F.col("id") + 1) * 37 % 201
    )
    star = spark.range(1000, 3000).select("id", F.lit(2500))
    expected = [
        {"node": node, "component": 1000 * (node > 200)}
        for node in (*range(1, 201), *range(1001, 3000))
    ]
    assert_rows_equal(connected_components(chain.union(star).toDF("a", "b")), expected)


def test_form_set_predicate_and_join_filters_are_equivalent(spark, small):
    warehouse = Warehouse(spark, small.folder)
    forms_df = warehouse.read("form_registry").filter("process_area = 'Intake'")
    staged_df = warehouse.read("staged_submissions")
    join_form_set = FormSet.of(forms_df, max_listed=3)
    assert join_form_set.ids is None
    assert_rows_equal(
        join_form_set.filter(staged_df),
        collect_rows(FormSet.of(forms_df).filter(staged_df)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small):
    pivot_plan = get_plan(facts.drum_group_pivot(spark, small.folder))
    assert len(re.findall(r"PushedFilters: .*In\(form_id", pivot_plan)) == 2
    assert "value_json" not in pivot_plan and "raw_json" not in pivot_plan
    matrix_plan = get_plan(examples.kpi_period_matrix(spark, small.folder))
    assert "GreaterThanOrEqual(intake_date,2026-01-01)" in matrix_plan
    batch_df = spark.range(5, 9).toDF("submission_id")
    details_plan = get_plan(
        details.get_current_details_for_batch(
            Warehouse(spark, small.folder).read("submission_details"), batch_df
        )
    )
    assert (
        "GreaterThanOrEqual(submission_id,5)" in details_plan
        and "EqualTo(http_status,200)" in details_plan
    )


def test_refresh_pushes_down_separate_range_for_outlier_id(spark, small):
    warehouse = Warehouse(spark, small.folder)
    ids_df = spark.range(10**9, 10**9 + 5).union(spark.range(7, 8))
    forms = FormSet.of(warehouse.read("form_registry"))
    for df in fact_tables.read_staged_rows(
        warehouse, forms, ids_df.toDF("submission_id")
    ):
        pushed_filters = re.search("PushedFilters: .*", get_plan(df))[0]
        assert re.findall(r"OrEqual\(submission_id,(\d+)\)", pushed_filters) == [
            "7",
            "7",
            "1000000000",
            "1000000004",
        ]


def test_batch_too_large_to_broadcast_shuffles_payloads_once(
    spark, small, skewed, monkeypatch
):
    details_df = Warehouse(spark, small.folder).read("submission_details")
    batch_df = materialize(
        details_df.select("submission_id").distinct().filter("submission_id % 2 = 0")
    )
    expected = collect_rows(
        details.get_current_details_for_batch(details_df, batch_df).select(
            "submission_id", "raw_json"
        )
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    assert (
        prune_to_batch_keys(details_df, batch_df, "submission_id").count()
        > details_df.join(batch_df, "submission_id").count()
    )
    current_df = details.get_current_details_for_batch(
        details_df, batch_df, checked=True
    ).select("submission_id", "raw_json")
    assert_rows_equal(current_df, expected)
    plan = get_executed_plan(current_df)
    assert plan.count("Exchange") == 2 and re.search(
        r"WindowGroupLimit .*Partial", plan
    )


def test_small_upsert_after_large_upsert_rewrites_one_file(
    spark, skewed, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("numbers", skewed)
    upsert_into(warehouse, "numbers", skewed.filter("id % 2 = 0"), ["id"])
    files = set(warehouse.read("numbers").inputFiles())
    upsert_into(warehouse, "numbers", skewed.filter("id >= 119900"), ["id"])
    assert (
        len(files) == 8
        and len(files - set(warehouse.read("numbers").inputFiles())) == 1
    )
    assert warehouse.read("numbers").count() == 120_000


def test_top_n_per_key_handles_large_n_on_skewed_key(skewed):
    top_df = (
        top_n_per_key(skewed, ["key"], ["id"], 1500, "rank")
        .filter("key = 0")
        .orderBy("rank")
    )
    assert top_df.select("id").collect() == skewed.filter("key = 0").orderBy(
        "id"
    ).select("id").take(1500)


@pytest.mark.parametrize(
    "job",
    [
        landing.trial_batch_cap,
        landing.flatten_responses,
        landing.flatten_drum_responses,
    ],
)
def test_json_body_is_parsed_once(spark, small, job):
    plan = get_plan(job(spark, small.folder))
    assert (
        len(
            re.findall(
                r"parseJson\(regexp_replace\(concat\(\[, (?:CASE WHEN \(http_status|body)",
                plan,
            )
        )
        == 1
    )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame written during the test."""
    plans = []
    original_write = type(spark.range(1)).write

    def recording_writer(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(1)), "write", property(recording_writer))
    return plans


def test_nightly_run_avoids_cross_joins_and_python_udfs(spark, small, written_plans):
    written_plans.append(
        get_plan(nightly.daily_factory_run(spark, small.folder, refresh_facts=True))
    )
    assert len(written_plans) > 30
    assert (
        re.findall(
            r"NestedLoopJoin|CartesianProduct|EvalPython", "".join(written_plans)
        )
        == []
    )


@pytest.mark.parametrize(
    ("stream", "state", "bounded"),
    [
        (stream_submission_upsert, "applied_sightings", {"submission_id"}),
        (
            stream_list_detail_match,
            "seen_",
            {"listing_id", "fetch_id", "listed_at_utc", "fetched_at_utc"},
        ),
    ],
)
def test_micro_batch_pushes_range_filters_to_state_scans(
    spark, small, tmp_path, written_plans, stream, state, bounded
):
    dataset = Dataset(tmp_path / "in")
    for batch_index in range(2):
        dataset.land(
            **{
                table: small[table][batch_index::2]
                for table in ("submission_pages", "submission_details")
            }
        )
    stream(
        spark,
        dataset.folder,
        str(tmp_path / "out"),
        pace=StreamSettings(files_per_batch=1),
    )
    filters = re.findall(
        rf"Location: .*/out/{state}.*\nPushedFilters: (.*)", "".join(written_plans)
    )
    assert set(re.findall(r"GreaterThanOrEqual\((\w+)", "".join(filters))) == bounded


def test_flattening_codegen_stays_below_jit_method_size_limit(spark, small):
    current_df = details.get_current_details(
        Warehouse(spark, small.folder).read("submission_details")
    )
    flattened_df = responses.parse_responses_lenient(
        current_df, responses.SHIFT_RULES
    ).select(*responses.RESPONSE_COLUMNS)
    code = get_executed_plan(flattened_df, "codegen")
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
