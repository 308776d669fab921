"""Detect each file's license from its own notice, falling back to the nearest ancestor license file.

Texts and templates are sparse TF-IDF vectors of unigrams and bigrams, stored as one row per term.
Cosine similarity is computed by joining on the term. Only built-in DataFrame operations are used.
"""

import functools
import operator
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passata.llm.frames import (
    left_join_lookup,
    get_unused_column_names,
    store,
    expand_struct,
)
from passata.llm.license_templates import PROPRIETARY, TEMPLATES
from passata.operators.evaluation import with_column_no_pushdown
from passata.operators.joins import join_lookup

UNRECOGNISED = "NOASSERTION"

# Case-insensitive keywords that locate candidate license notices in a file.
LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "warrant",
    "released under",
    "cc by",
    "cc0 1.0",
)

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying)(-[\w-]+(\.\d+)*)?(\.(txt|md|rst|(?-i:[A-Z]{3,})))?$"
_SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"
_PARAGRAPH_END = r"\n\s*\n"
_WORD_SEPARATOR = r"\s[\s#/*;%-]*+"

_BLOCK_SEPARATOR = "\x1e"
_LINE_COMMENT = "#|//|--|;|%"
_COMMENT_START = rf"^\s*+({_LINE_COMMENT}|/\*|<!--)"
# Matches the last of consecutive lines with the same comment marker, or a non-comment line followed by a comment.
_LINE_BEFORE_BOUNDARY = rf"(?m)^\h*+(?:({_LINE_COMMENT}).*+\n(?!\h*+\1)|(?!{_LINE_COMMENT}).*+\n(?=\h*+(?:{_LINE_COMMENT})))"
_BLOCK_BOUNDARY = rf"""{_BLOCK_SEPARATOR}|(?=/\*|<!--)|\*/|-->|"{{3}}|'{{3}}"""


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.5,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Add the ``license``, ``similarity`` (cosine), ``license_path`` and ``inherited`` columns.

    ``templates`` holds (license, text) pairs. License files are identified by name and compared in
    full. In other files, ``keywords`` locate headers at any position. The comment and the paragraphs
    around each keyword are compared in full, as is the concatenation of all sentences with a keyword.
    The best template scoring at least ``threshold`` determines the file's own license. The fallback
    is an excerpt scoring at least ``(1 + threshold) / 2``: a paragraph of a license file, such as its
    title, or a sentence of any other file. In a header, any detected license takes precedence over
    "All rights reserved".

    A file without its own license inherits from the license file in the nearest ancestor folder. If
    that file matches no template, the result is ``NOASSERTION``. Ties are broken by license name,
    then by path.

    A null or empty text has no notice. A null path inherits nothing. All four columns are null for
    a file without any license. Rows with the same path are each classified by their own text.
    """
    path = F.col(path_column)
    text = F.col(text_column)
    file_key = F.struct(path.alias("path"), F.xxhash64(text).alias("text_hash"))
    candidates = _extract_passages(text, path.rlike(_LICENSE_FILE), keywords)
    passages = files.select(file_key.alias("file"), F.inline_outer(candidates)).dropna(
        subset="text"
    )
    # Few files have a passage, so without rebalancing every scan task would write a tiny file.
    passages = store(
        passages.withColumn("passage", F.unhex(F.sha2("text", 256))).hint("rebalance")
    )

    # Compare each distinct passage once. Deduplication partitions by passage, so its terms need no further shuffle.
    matches = _match_templates(
        passages.dropDuplicates(["passage"]), templates, threshold
    )
    file_matches = store(
        _best_match_per_file(
            join_lookup(passages, matches, ["passage"]), (1 + threshold) / 2
        )
    )
    license_files = file_matches.filter(F.col("file.path").rlike(_LICENSE_FILE))
    declared_licenses = license_files.groupBy(
        _folder_segments(F.col("file.path")).alias("ancestor")
    ).agg(F.min("verdict").alias("verdict"))
    folder_licenses = _resolve_folder_licenses(
        files.select(_folder_segments(path).alias("folder")).distinct(),
        declared_licenses,
    )

    own_column, inherited_column = get_unused_column_names(files, "own", "above")
    joined = left_join_lookup(
        files, file_matches.toDF("file", own_column), {"file": file_key}
    )
    joined = left_join_lookup(
        joined,
        folder_licenses.toDF("folder", inherited_column),
        {"folder": _folder_segments(path)},
    )
    resolved = F.coalesce(own_column, inherited_column)
    fields = [
        resolved[name].alias(name) for name in ("license", "similarity", "license_path")
    ]
    inherited = F.when(resolved.isNotNull(), F.col(own_column).isNull()).alias(
        "inherited"
    )
    return expand_struct(joined, F.struct(*fields, inherited)).drop(
        own_column, inherited_column
    )


def _extract_passages(
    text: Column, is_license_file: Column, keywords: Sequence[str]
) -> Column:
    """Return a file's candidate passages as an array of (``text``, ``is_excerpt``) structs. Texts may be null."""

    def has_keyword(passage: Column) -> Column:
        def contains_keyword(lowered: Column, keyword: str) -> Column:
            first, *rest = words = keyword.lower().split(" ")
            pattern = _WORD_SEPARATOR.join(map(re.escape, words))
            return (
                lowered.contains(first) & lowered.rlike(pattern)
                if rest
                else lowered.contains(first)
            )

        return _let(
            F.lower(passage),
            lambda lowered: functools.reduce(
                operator.or_,
                (contains_keyword(lowered, keyword) for keyword in keywords),
            ),
        )

    def tag_passages(passages: Column, is_excerpt: bool) -> Column:
        return F.transform(
            passages,
            lambda passage: F.struct(
                passage.alias("text"), F.lit(is_excerpt).alias("is_excerpt")
            ),
        )

    def extract_keyword_sentences(parts: Column) -> Column:
        sentences = F.transform(
            F.filter(parts, has_keyword), lambda part: F.split(part, _SENTENCE_END)
        )
        return F.filter(F.flatten(sentences), has_keyword)

    def extract_headers(blocks: Column) -> Column:
        def extract_keyword_context(paragraphs: Column) -> Column:
            comments = F.filter(blocks, lambda block: block.rlike(_COMMENT_START))
            runs = _let(
                F.transform(paragraphs, has_keyword),
                lambda keyword_mask: _build_keyword_excerpts(paragraphs, keyword_mask),
            )
            headers = tag_passages(
                F.filter(F.concat(comments, runs), has_keyword), False
            )
            return _let(
                extract_keyword_sentences(paragraphs),
                lambda sentences: F.concat(
                    headers,
                    tag_passages(F.array(F.array_join(sentences, " ")), False),
                    tag_passages(sentences, True),
                ),
            )

        return _let(
            F.flatten(F.transform(blocks, _unwrap_paragraphs)), extract_keyword_context
        )

    full_text = F.when(is_license_file, F.coalesce(text, F.lit("")))
    paragraphs = tag_passages(
        F.filter(F.array_remove(F.split(text, _PARAGRAPH_END), text), has_keyword), True
    )
    parts = F.when(is_license_file, paragraphs).otherwise(
        _let(_split_blocks(text), extract_headers)
    )
    # Also split on line breaks, since tags and footers end without a period.
    notice = tag_passages(
        F.array(F.array_join(extract_keyword_sentences(F.split(text, "[\r\n]")), " ")),
        False,
    )
    # Skip splitting for texts that contain no keyword.
    keyword_passages = F.when(has_keyword(text), F.concat(notice, parts)).otherwise(
        F.array()
    )
    return F.concat(tag_passages(F.array(full_text), False), keyword_passages)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so that it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _split_blocks(text: Column) -> Column:
    """Split the text at comment and docstring boundaries. Comments on consecutive lines form one block."""
    normalized = F.regexp_replace(
        F.regexp_replace(text, r"\r\n?", "\n"), r"\*/\h*+\n\h*+/\*", "\n"
    )
    return F.split(
        F.regexp_replace(normalized, _LINE_BEFORE_BOUNDARY, f"$0{_BLOCK_SEPARATOR}"),
        _BLOCK_BOUNDARY,
    )


def _unwrap_paragraphs(block: Column) -> Column:
    """Split a block into single-line paragraphs, stripping leading comment markers and bullets from each line."""
    paragraphs = F.split(
        F.regexp_replace(block, r"(?m)^[^\p{L}\p{N}\n]++", ""), _PARAGRAPH_END
    )
    return F.array_remove(
        F.transform(
            paragraphs,
            lambda paragraph: F.trim(F.replace(paragraph, F.lit("\n"), F.lit(" "))),
        ),
        "",
    )


def _build_keyword_excerpts(paragraphs: Column, keyword_mask: Column) -> Column:
    """Concatenate each run of keyword paragraphs: alone, and with the previous paragraph, the next, or both."""

    def concat_runs(offsets: Sequence[int]) -> Column:
        def mask_paragraph(paragraph: Column, index: Column) -> Column:
            near_keyword = functools.reduce(
                operator.or_,
                (F.get(keyword_mask, index + offset) for offset in offsets),
            )
            return F.when(near_keyword, paragraph).otherwise(_BLOCK_SEPARATOR)

        return F.split(
            F.array_join(F.transform(paragraphs, mask_paragraph), " "),
            f" ?{_BLOCK_SEPARATOR} ?",
        )

    return F.array_distinct(
        F.concat(*map(concat_runs, ((0,), (0, 1), (-1, 0), (-1, 0, 1))))
    )


def _best_match_per_file(passages: DataFrame, excerpt_threshold: float) -> DataFrame:
    """Return the best ``verdict`` for each license file and any other ``file`` with a match. Lowest sorts best."""
    is_license_file = F.col("file.path").rlike(_LICENSE_FILE).eqNullSafe(True)
    # Headers often say "All rights reserved" before granting a license, so that sentence alone is inconclusive.
    is_rights_reserved = F.col("license").eqNullSafe(PROPRIETARY) & ~is_license_file
    is_strong_match = (F.col("similarity") >= excerpt_threshold) & ~is_rights_reserved
    similarity = F.when(~F.col("is_excerpt") | is_strong_match, F.col("similarity"))
    ranked_match = F.struct(
        F.struct(
            similarity.isNull(), is_rights_reserved, "is_excerpt", -similarity
        ).alias("rank"),
        F.nvl2(similarity, "license", F.lit(UNRECOGNISED)).alias("license"),
        F.col("file.path").alias("license_path"),
        similarity.alias("similarity"),
    )
    return (
        passages.filter(similarity.isNotNull() | is_license_file)
        .groupBy("file")
        .agg(F.min(ranked_match).alias("verdict"))
    )


def _folder_segments(path: Column) -> Column:
    """Return the folder names in a file path as an array."""
    return F.filter(
        F.split(F.regexp_extract(path, "(?s)^(.*)/", 1), "/"),
        lambda name: ~name.isin("", "."),
    )


def _resolve_folder_licenses(
    folders: DataFrame, declared_licenses: DataFrame
) -> DataFrame:
    """Resolve each folder's license from the nearest ancestor that declares one, including the folder itself."""
    depths = folders.select(
        "folder", F.explode(F.sequence(F.lit(0), F.array_size("folder"))).alias("depth")
    )
    ancestors = depths.withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    return (
        join_lookup(ancestors, declared_licenses, ["ancestor"], "inner")
        .groupBy("folder")
        .agg(F.max_by("verdict", "depth"))
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per text and distinct unigram or bigram, with its log-scaled ``frequency``.

    ``squares`` is the sum of the text's squared frequencies. Terms are counted within each row by
    run-length encoding a sorted array, which avoids an aggregation over all terms.
    """
    normalized = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    words = texts.select(
        *keys,
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0).alias("words"),
    )
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    terms = words.select(
        *keys, F.sort_array(F.concat("words", F.array_compact(bigrams))).alias("terms")
    )
    run_ends = F.transform(
        "terms",
        lambda term, index: F.when(~term.eqNullSafe(F.get("terms", index + 1)), index),
    )

    def encode_run(run_end: Column, run_index: Column) -> Column:
        run_length = run_end - F.coalesce(F.get("ends", run_index - 1), F.lit(-1))
        return F.struct(
            F.get("terms", run_end).alias("term"),
            (1 + F.log(run_length)).alias("frequency"),
        )

    vectors = with_column_no_pushdown(
        terms.withColumn("ends", F.array_compact(run_ends)),
        "vector",
        F.transform("ends", encode_run),
    )
    sum_of_squares = F.aggregate(
        "vector.frequency",
        F.lit(0.0),
        lambda acc, frequency: acc + frequency * frequency,
    )
    return vectors.withColumn("squares", sum_of_squares).select(
        *keys, "squares", F.inline("vector")
    )


def _idf(licenses_with_term: Column, templates: Sequence[tuple[str, str]]) -> Column:
    """Compute smoothed IDF over licenses rather than files, so that files do not affect each other's scores."""
    return 1 + F.log((1 + len(dict(templates))) / (1 + licenses_with_term))


def _build_template_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index with each ``term``, its ``idf`` and its L2-normalized weight per template."""
    licenses, template_texts = (
        F.lit(list(column)) for column in zip(*templates, strict=True)
    )
    texts = spark.range(1, numPartitions=1).select(
        F.posexplode(template_texts).alias("template", "text")
    )
    terms = _term_frequencies(
        texts.withColumn("license", licenses[F.col("template")]), "template", "license"
    )
    idf = _idf(
        F.size(F.collect_set("license").over(Window.partitionBy("term"))), templates
    )
    weight = F.col("frequency") * F.col("idf")
    unit_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    weighted = terms.withColumn("idf", idf).withColumn("unit_weight", unit_weight)
    postings = F.collect_list(F.struct("template", "license", "unit_weight"))
    return weighted.groupBy("term", "idf").agg(postings.alias("uses"))


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the ``license`` and ``similarity`` of each passage's best template, if it meets ``threshold``."""
    # Safe to broadcast: the size of the postings depends only on the templates, not on the input files.
    postings = F.broadcast(
        store(_build_template_postings(passages.sparkSession, templates))
    )
    shared_terms = _term_frequencies(passages, "passage").join(postings, "term")
    # All out-of-vocabulary terms have the same IDF, so the norm can be derived from the shared terms alone.
    weight = F.col("frequency") * F.col("idf")
    max_idf = _idf(F.lit(0), templates)
    norm_correction = F.sum((F.col("frequency") * max_idf) ** 2 - weight**2).over(
        Window.partitionBy("passage")
    )
    weighted = shared_terms.withColumns(
        {
            "weight": weight,
            "norm": F.sqrt(F.col("squares") * max_idf**2 - norm_correction),
        }
    )
    products = weighted.select("passage", "weight", "norm", F.inline("uses"))
    cosine = F.round(
        F.sum(F.col("weight") * F.col("unit_weight") / F.col("norm")), 6
    ).alias("similarity")
    matches = (
        products.groupBy("passage", "template", "license")
        .agg(cosine)
        .filter(F.col("similarity") >= threshold)
    )
    best_match = F.min(F.struct(-F.col("similarity"), "license", "similarity")).alias(
        "best"
    )
    return (
        matches.groupBy("passage")
        .agg(best_match)
        .select("passage", "best.license", "best.similarity")
    )
