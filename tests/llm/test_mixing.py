"""Tests for source mixing: budget allocation, min-cost flow against brute force, and sampling guarantees."""

import itertools
import random
from collections import Counter

import pytest

from passata.errors import JobError
from passata.llm.mix_plan import allocate_capped_budget, solve_min_cost_flow
from passata.llm.mixing import MixConfig, mix_sources
from tests.llm.support import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_excess_budget_of_capped_sources_is_redistributed():
    targets = allocate_capped_budget(
        {"a": 5, "b": 2, "c": 1, None: 1},
        {"a": 10, "b": 40, "c": 900, None: 900, "d": 9},
        100,
    )
    assert targets == pytest.approx({"a": 10, "b": 40, "c": 25, None: 25, "d": 0})


@pytest.mark.parametrize("seed", range(30))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    sizes = {pattern: rng.choice([1, 2, 4]) for pattern in patterns}
    quotas = {s: rng.randrange(6) for s in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in outflow) or any(
            inflow[source] > quotas[source] for source in inflow
        ):
            return -1, 0
        return outflow.total(), -sum(
            tokens * (tokens + 1) / sizes[pattern]
            for pattern, tokens in outflow.items()
        )

    flow = solve_min_cost_flow(sizes, quotas, max_passes=2)
    all_flows = itertools.product(*(range(quotas[source] + 1) for _, source in arcs))
    assert score_flow(
        [flow[pattern].get(source, 0) for pattern, source in arcs]
    ) == max(map(score_flow, all_flows))


def test_multi_source_documents_are_assigned_to_avoid_oversampling(spark):
    generator = RandomTextGenerator(1)
    sources = [["web"]] * 900 + [["code"]] * 100 + [["web", "code", "web"]] * 200
    rows = [
        (doc_id, generator.text(generator.randrange(5, 16)), names)
        for doc_id, names in enumerate(sources)
    ]
    docs = documents(spark, rows, "doc_id long, text string, source array<string>")
    config = MixConfig({"web": 1, "code": 1}, budget_share=0.45)
    mix = mix_sources(docs, config)
    assignments = collect_rows(mix.documents())
    tokens_by_source = Counter()
    for row in assignments:
        assert (
            set(row["charged_to"]) <= set(row["source"])
            and row["copies"] == len(row["charged_to"]) <= 1
        )
        tokens_by_source.update(dict.fromkeys(row["charged_to"], row["size"]))
    assert all(
        abs(tokens_by_source[row["source"]] - row["target"]) <= 16
        for row in collect_rows(mix.sources)
    )
    rerun_df = mix_sources(docs.repartition(3), config).corpus()
    assert sorted(row.doc_id for row in rerun_df.collect()) == sorted(
        row["doc_id"] for row in assignments if row["copies"]
    )


def test_target_is_met_when_source_is_mostly_duplicates_of_one_row(spark):
    rows = [(0, "x y", "a")] * 3000 + [
        (doc_id, "x y", "ab"[doc_id % 2]) for doc_id in range(1, 3001)
    ]
    docs = documents(spark, rows, "doc_id long, text string, source string")
    corpus = mix_sources(docs, MixConfig({"a": 1, "b": 1}, budget_share=0.8)).corpus()
    assert dict(corpus.groupBy("source").count().collect()) == {"a": 2400, "b": 2400}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "w " * 200_000, "long"),
        (4, "not wanted", "other"),
    ]
    rows += [(None, "x y", None), (5, "x y", "a")] * 50
    docs = with_conflicting_columns(
        documents(spark, rows, "doc_id long, text string, source string")
    )
    mix = mix_sources(
        docs.selectExpr("*", "'old' AS size"),
        MixConfig({"a": 1, None: 1, "long": 1, "empty": 1}, 5.0),
    )
    copies = set(
        mix.documents()
        .dropna(subset="text")
        .select("source", "size", "copies")
        .collect()
    )
    assert copies == {
        ("a", 2, 2),
        (None, 2, 2),
        ("long", 200_000, 2),
        ("other", 2, 0),
        ("empty", 0, 0),
    }
    corpus = collect_rows(mix.corpus())
    assert {row["size"] for row in corpus} == {"old"} and sum(
        row["text"] == "x y" for row in corpus
    ) == 200
    assert_conflicting_columns_preserved(corpus)
    with pytest.raises(JobError, match="more than 2 combinations"):
        mix_sources(docs, MixConfig({}, max_patterns=2))
