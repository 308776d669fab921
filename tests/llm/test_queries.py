"""Tests for the report queries and the corpus pipeline, on both populated and empty tables."""

import shutil
import zlib
from collections import Counter
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from passata.llm import definitions, queries
from passata.llm.frames import store
from passata.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    queries.nearest_embeddings: "query_id long, rank int, vec_id long, score long",
    queries.source_mix: """
        doc_id long, size long, source_size long, target double, taken long, source string, copies int""",
    queries.document_shards: """
        doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int""",
    queries.near_duplicate_documents: "doc_id long, class_id long, keep boolean",
    queries.toxicity_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.document_languages: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.repeated_passages: "doc_id long, n_words long, n_removed long, kept_sha256 string",
    queries.benchmark_contamination: """
        doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean""",
    queries.archived_pages: """
        page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long""",
}


def in_fold(row, fold, of):
    return zlib.crc32(str(row["doc_id"]).encode()) % of == fold


def copy_dataset(dataset, folder, **overrides):
    """Copy the dataset's corpus tables to ``folder``, replacing the rows of any table named in ``overrides``."""
    for table in TABLES:
        source, target = (
            Path(base_dir, f"{table}.parquet") for base_dir in (dataset.folder, folder)
        )
        if table in overrides:
            pq.write_table(
                pa.Table.from_pylist(overrides[table], pq.read_schema(source)), target
            )
        else:
            shutil.copyfile(source, target)
    return str(folder)


@pytest.fixture(scope="module")
def empty(small, tmp_path_factory):
    return copy_dataset(
        small, tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, [])
    )


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty, query):
    result = query(spark, empty)
    assert (result.dtypes, result.collect()) == (
        documents(spark, [], SCHEMAS[query]).dtypes,
        [],
    )


def test_empty_input_returns_no_licenses_or_shards(spark, empty):
    assert (
        scan_licenses(documents(spark, [], "path string, text string")).collect() == []
    )
    assert corpus_pipeline.run(spark, empty).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.nearest_embeddings,
            definitions.NEAREST_EMBEDDINGS,
            id="nearest embeddings",
        ),
        pytest.param(
            queries.repeated_passages,
            definitions.REPEATED_PASSAGES,
            id="repeated passages",
        ),
        pytest.param(
            queries.benchmark_contamination,
            definitions.BENCHMARK_CONTAMINATION,
            id="contamination",
        ),
        pytest.param(
            queries.archived_pages, definitions.ARCHIVED_PAGES, id="archived pages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, history, query, statement):
    assert_rows_equal(query(spark, history.folder), history.query(statement))


def test_each_source_is_within_half_a_document_of_its_target(spark, history):
    rows = collect_rows(queries.source_mix(spark, history.folder))
    sizes = {
        row["doc_id"]: len(row["text"].encode().split()) for row in history["documents"]
    }
    assert {row["doc_id"]: row["size"] for row in rows} == sizes and max(
        row["copies"] for row in rows
    ) == 2
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, history, tmp_path
):
    scores = collect_rows(queries.toxicity_scores(spark, history.folder))
    predicted = {row["doc_id"]: row["predicted"] for row in scores if row["held_out"]}
    confusion = Counter(
        (row["toxic"], predicted[row["doc_id"]])
        for row in history["labels"]
        if in_fold(row, 1, of=3)
    )
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )
    flipped = [
        {**row, "toxic": row["toxic"] ^ in_fold(row, 1, of=3)}
        for row in history["labels"]
    ]
    assert_rows_equal(
        queries.toxicity_scores(spark, copy_dataset(history, tmp_path, labels=flipped)),
        scores,
    )


def test_language_detection_is_accurate_on_held_out_set_without_label_leakage(
    spark, history, tmp_path
):
    rows = collect_rows(queries.document_languages(spark, history.folder))
    ground_truth = {
        row["doc_id"]: row["lang"]
        for row in history["documents"]
        if in_fold(row, 2, of=4)
    }
    assert (
        fmean(
            row["lang_pred"] == ground_truth[row["doc_id"]]
            for row in rows
            if row["held_out"]
        )
        > 0.97
    )
    masked = [
        {**row, "lang": "xx"} if row["doc_id"] in ground_truth else row
        for row in history["documents"]
    ]
    assert_rows_equal(
        queries.document_languages(
            spark, copy_dataset(history, tmp_path, documents=masked)
        ),
        rows,
    )


def test_each_pipeline_stage_takes_effect_and_handles_edge_case_rows(spark, history):
    clean_text = " ".join(f"word{n}" for n in range(200))
    benchmark_text = history["benchmark"][0]["text"]
    toxic_id = next(
        row["doc_id"]
        for row in history["labels"]
        if row["toxic"] and not in_fold(row, 1, of=3)
    )
    texts = {
        -1: None,
        -2: "",
        -3: f"{clean_text} and more",
        -4: clean_text,
        -5: f"{'padding ' * 100_000}{benchmark_text}",
        None: "no id",
    }
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in texts.items()
    ] * 2
    input_df = queries.read_table(spark, history.folder, "documents")
    docs = with_conflicting_columns(
        input_df.union(documents(spark, edge_case_rows, DOCUMENTS_SCHEMA))
    )
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, history.folder))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")

    assert toxic_id not in id_counts["toxicity"] and all(
        id_counts["toxicity"][doc_id] == 2 for doc_id in texts
    )
    assert texts.keys() - id_counts["near_duplicates"] == {
        -3
    } and texts.keys() - id_counts["decontamination"] == {-3, -5}
    assert (
        id_counts["decontamination"]
        < id_counts["near_duplicates"]
        < id_counts["toxicity"]
    )
    assert (
        id_counts["mixing"].keys() < id_counts["decontamination"].keys()
        and id_counts["sharding"] == id_counts["mixing"]
    )
    assert id_counts["mixing"].total() == pytest.approx(
        1.5 * id_counts["decontamination"].total(), rel=0.1
    )
    assert_conflicting_columns_preserved(collect_rows(docs.drop("text")))
