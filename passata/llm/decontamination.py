"""Find and remove training documents that contain passages from benchmark items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.llm.frames import left_join_lookup, materialize_with_cleanup, anti_join
from passata.llm.phrase_index import PhraseIndex

WINDOW = 10


def build_contamination_report(
    index: PhraseIndex, benchmark_df: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Report benchmark overlap for each indexed row, given the ``item_id`` and ``text`` of benchmark items.

    A word counts as a hit if it is part of a match of ``window`` consecutive words of an item, or of
    an entire shorter item; see :meth:`PhraseIndex.search` for ``slop``. Returns ``doc_id``,
    ``n_words``, ``n_hit``, the matched ``spans`` of word positions, the distinct ``item_ids`` sorted as
    strings, and ``contaminated``.

    Null and empty texts, in documents or items, never match. An item with a null id counts toward hits
    but is not listed. Each row is evaluated on its own full text, even if its id is null or duplicated.
    """
    matches_df = _matches(index, benchmark_df, window, slop)
    hits_df = matches_df.groupBy(_document_key().alias("document")).agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
        F.sort_array(F.collect_set("query_id")).alias("item_ids"),
    )
    spans, item_ids = (F.coalesce(name, F.array()) for name in ("spans", "item_ids"))
    return left_join_lookup(
        index.documents(), hits_df, {"document": _document_key()}
    ).select(
        "doc_id",
        "n_words",
        _count_covered_words(spans).alias("n_hit"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
        (F.size(spans) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`build_contamination_report` flags. The index is released after the search."""

    def find_contaminated_keys() -> DataFrame:
        matches_df = _matches(
            PhraseIndex.build(docs, id_column, text_column), benchmark_df, window, slop
        )
        return matches_df.select(_document_key().alias("document")).distinct()

    join_key = F.struct(
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    return anti_join(
        docs,
        materialize_with_cleanup(docs.sparkSession, find_contaminated_keys),
        {"document": join_key},
    )


def _matches(
    index: PhraseIndex, benchmark_df: DataFrame, window: int, slop: int
) -> DataFrame:
    return index.search(
        benchmark_df.select(F.col("item_id").alias("query_id"), "text"), window, slop
    )


def _document_key() -> Column:
    return F.struct("doc_id", "text_hash")


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of sorted spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reach"], span["stop"])
        word_count = acc["words"] + max_stop - F.greatest(acc["reach"], span["start"])
        return F.struct(word_count.alias("words"), max_stop.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), add_span
    )["words"]
