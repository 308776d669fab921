"""Mix possibly overlapping sources to target weights with minimal repetition."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from passata.llm.frames import collect_at_most, create_local_df, get_unused_column_names
from passata.llm.lineup import BucketedPrefixSum, find_interval
from passata.llm.mix_plan import Source, allocate_capped_budget, solve_min_cost_flow
from passata.llm.words import word_count

_INTERVAL_TYPE = "struct<start: long, stop: long, source: string>"
_PLANS_SCHEMA = f"pattern array<string>, plan struct<total: long, stretches: array<{_INTERVAL_TYPE}>>"
_SOURCES_SCHEMA = "source string, source_size long, target double, routed long"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a data mix. Sources without a weight get no budget; ``None`` refers to the null source.

    The mix is ``budget_share`` times the size of the corpus and includes each document at most
    ``max_copies`` times. Planning runs on the driver with one total per combination of sources, so
    the job fails if the corpus has more than ``max_patterns`` combinations.
    """

    weights: Mapping[Source, float]
    budget_share: float = 1.0
    max_copies: int = 2
    seed: int = 0
    max_patterns: int = 100_000


@dataclass(frozen=True)
class MixPlan:
    """The result of planning a data mix.

    ``sources`` lists each ``source`` with its ``source_size``, its ``target`` and the number of words
    ``routed`` to it. A target is missed only when overlapping sources together request more words
    than are available.
    """

    sources: DataFrame
    _rows: DataFrame
    _choice: str

    def documents(self) -> DataFrame:
        """Return every input row with its ``size``, number of ``copies`` and each copy's source (``charged_to``)."""
        size = F.col(self._choice)["size"]
        charged_to = F.col(self._choice)["charged_to"]
        new_columns = {
            "size": size,
            "copies": F.size(charged_to),
            "charged_to": charged_to,
        }
        return self._rows.withColumns(new_columns).drop(self._choice)

    def corpus(self) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of each input row."""
        return self._rows.withColumn(
            self._choice, F.explode(F.col(self._choice)["charged_to"])
        ).drop(self._choice)


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> MixPlan:
    """Compute how many copies of each document to sample. ``source_column`` holds a source or an array of sources.

    Documents with the same sources are sorted in a seeded order that repeats on every pass. Each
    source gets an interval of that sequence, sized by the flow routed to it. A copy is assigned to the
    interval that contains its midpoint, so each interval is accurate to within one document.

    Sizes are word counts of the full text. Null and empty texts have size 0 and are sampled like their
    neighbors in the sort order. A null source is a valid source, but a null or empty array means no
    source. Duplicate rows and rows with a null id are treated like any other. Results are deterministic.
    """
    spark = docs.sparkSession
    sort_hash = F.xxhash64(F.lit(config.seed), F.lit("mix"), id_column, text_column)
    prefix_sum = BucketedPrefixSum(
        docs,
        _source_set(docs, source_column),
        word_count(F.col(text_column)),
        sort_hash,
    )
    totals = collect_at_most(
        prefix_sum.totals().orderBy("group"),
        config.max_patterns,
        "combinations of sources",
    )
    pattern_sizes = {tuple(pattern): size for pattern, size in totals}
    source_sizes = Counter()
    routed = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))

    caps = {source: config.max_copies * size for source, size in source_sizes.items()}
    targets = allocate_capped_budget(
        config.weights, caps, config.budget_share * sum(pattern_sizes.values())
    )
    flows = solve_min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        config.max_copies,
    )
    for flow in flows.values():
        routed.update(flow)
    [allocation_column] = get_unused_column_names(docs, "choice")

    def allocate_copies(plan: Column, offset: Column, size: Column) -> Column:
        passes = F.sequence(F.lit(0), F.lit(config.max_copies - 1))
        midpoint = offset + size / 2
        intervals = F.transform(
            passes,
            lambda pass_index: find_interval(
                plan["stretches"], pass_index * plan["total"] + midpoint
            ),
        )
        charged_to = F.transform(
            F.array_compact(intervals), lambda interval: interval["source"]
        )
        return F.struct(
            F.struct(size.alias("size"), charged_to.alias("charged_to")).alias(
                allocation_column
            )
        )

    plan_rows = (
        (pattern, (pattern_sizes[pattern], _flow_to_intervals(flow)))
        for pattern, flow in flows.items()
    )
    source_rows = (
        (source, size, targets[source], routed[source])
        for source, size in source_sizes.items()
    )
    allocated_docs = prefix_sum.share_out(
        create_local_df(spark, plan_rows, _PLANS_SCHEMA), allocate_copies
    )
    return MixPlan(
        create_local_df(spark, source_rows, _SOURCES_SCHEMA),
        allocated_docs,
        allocation_column,
    )


def _source_set(docs: DataFrame, source_column: str) -> Column:
    sources = F.col(source_column)
    if not isinstance(docs.schema[source_column].dataType, ArrayType):
        sources = F.array(sources)
    return F.sort_array(
        F.array_distinct(F.coalesce(sources, F.array()).cast("array<string>"))
    )


def _flow_to_intervals(flow: Mapping[Source, int]) -> list[tuple[int, int, Source]]:
    bounds = pairwise(accumulate(flow.values(), initial=0))
    return [
        (start, stop, source)
        for (start, stop), source in zip(bounds, flow, strict=True)
    ]
