"""Word-level language identification, backing off to shorter character n-grams for out-of-vocabulary words.

The method is from Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification"
(2016). A feature is a whole word (order 0) or an n-gram of a word padded with a space on each side.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.llm.arrays import (
    lengths_to_offsets,
    ragged_indices,
    ranges,
    run_offsets,
    sum_by_key,
    to_list_array,
)
from passata.llm.frames import (
    left_join_lookup,
    store,
    materialize_with_cleanup,
    sanitize_utf8,
    expand_struct,
)
from passata.llm.words import (
    NOT_ALPHABETIC,
    Words,
    iter_chunks,
    combine_hashes,
    span_hashes,
    to_utf8_bytes,
)
from passata.operators.joins import join_lookup

UNDETERMINED = "und"

_WHOLE_WORD = 0
_BACKOFF_ORDERS = (_WHOLE_WORD, 5, 4, 3, 2, 1)
# Smoothing: a feature unseen in a language is scored at this fraction of the minimum frequency.
_UNSEEN_SHARE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Sparse feature weights by sorted key. Entries ``offsets[i]:offsets[i + 1]`` list the languages with key ``i``.

    An entry's gain is the feature's log frequency in its language minus that of an unseen feature.
    If the entries do not all fit in memory, ``table`` holds the per-language ``gains`` of every ``key``,
    and ``complete`` flags the in-memory keys whose entries are all present.
    """

    languages: tuple[str, ...]
    keys: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray
    complete: np.ndarray
    table: DataFrame | None

    def held_gains(
        self, words: pa.Array, order: int
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Look up features of this order in memory, returning each word's summed gains, hit count and missing keys."""
        word_indices, keys = _extract_features(words, order)
        positions = np.searchsorted(self.keys, keys)
        is_hit = positions < len(self.keys)
        is_hit[is_hit] = (self.keys[positions[is_hit]] == keys[is_hit]) & self.complete[
            positions[is_hit]
        ]
        missing_keys = to_list_array(
            keys[~is_hit],
            lengths_to_offsets(
                np.bincount(word_indices[~is_hit], minlength=len(words))
            ),
        )
        word_indices = word_indices[is_hit]
        starts = self.offsets[positions[is_hit]]
        stops = self.offsets[positions[is_hit] + 1]
        entries = ranges(starts, stops)
        sums = np.zeros((len(words), len(self.languages)))
        flat_indices = (
            np.repeat(word_indices, stops - starts) * len(self.languages)
            + self.entry_languages[entries]
        )
        np.add.at(
            sums.reshape(-1), flat_indices, self.entry_gains[entries].astype(float)
        )
        return sums, np.bincount(word_indices, minlength=len(words)), missing_keys

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return the mean gain per word and language, using the first backoff order with any known features."""
        scores = np.zeros((len(words), len(self.languages)))
        pending = np.arange(len(words))
        for order in _BACKOFF_ORDERS:
            sums, hit_counts, _ = self.held_gains(words.take(pending), order)
            scores[pending] = sums / np.maximum(hit_counts, 1)[:, None]
            pending = pending[hit_counts == 0]
        return scores


def train_language_model(
    examples: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    min_frequency: float = 2e-6,
    max_entries: int = 1_000_000,
) -> LanguageModel:
    """Train a model from the word and n-gram counts of all examples. Rows with a null language are ignored.

    The model keeps every feature. At most ``max_entries`` entries are sent to each executor: all if they
    fit, otherwise the words and n-grams that reach ``min_frequency`` in some language, most common first.
    The rest are joined from a table in shared storage, which persists for the lifetime of the application.
    An unseen feature is scored at a tenth of ``min_frequency``, or of the lowest observed frequency if lower.
    """
    texts = examples.filter(F.col(language_column).isNotNull()).select(
        F.col(language_column).cast("string").alias("language"),
        sanitize_utf8(text_column).alias("text"),
    )
    total_count = F.sum("count").alias("count")
    words = texts.mapInArrow(_count_words, "language string, word string, count long")
    features = (
        words.groupBy("language", "word")
        .agg(total_count)
        .mapInArrow(_count_features, "language string, order int, key long, count long")
    )
    features = store(features.groupBy("language", "order", "key").agg(total_count))
    totals = features.groupBy("language", "order").agg(F.sum("count").alias("total"))
    frequency = (F.col("count") / F.col("total")).alias("frequency")
    features = join_lookup(features, totals, ["language", "order"]).select(
        *features.columns, frequency
    )
    names, min_observed, num_entries = features.agg(
        F.collect_set("language"), F.min("frequency"), F.count("*")
    ).first()
    languages = tuple(sorted(names))
    unseen_frequency = _UNSEEN_SHARE * min(min_frequency, min_observed or 1)
    gain = F.log(F.col("frequency") / unseen_frequency)
    gains = F.array(
        *(
            F.max(F.when(F.col("language") == name, gain).otherwise(0))
            for name in languages
        )
    )
    table = store(
        features.groupBy("order", "key").agg(
            gains.cast("array<float>").alias("gains"), total_count
        )
    )

    # The number of frequent features is bounded regardless of corpus size, which limits what a single task must sort.
    is_frequent = F.array_max("gains") >= math.log(min_frequency / unseen_frequency)
    size = F.size(F.filter("gains", lambda x: x > 0)).alias("size")
    entries = (
        table.filter(is_frequent | F.lit(num_entries <= max_entries))
        .select("key", "count", size, F.posexplode("gains").alias("language", "gain"))
        .filter(F.col("gain") > 0)
        .orderBy(F.desc("count"), "key", "language")
        .limit(max_entries)
        .toArrow()
        .sort_by("key")
    )
    keys, language_indices, gains, sizes = (
        np.asarray(entries[name]) for name in ("key", "language", "gain", "size")
    )
    offsets = run_offsets(keys).astype(np.int32)
    keys = keys[offsets[:-1]]
    complete = sizes[offsets[:-1]] == np.diff(offsets)
    return LanguageModel(
        languages,
        keys,
        offsets,
        language_indices,
        gains,
        complete,
        table if num_entries > max_entries else None,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted ``language`` of each full text and a ``confidence`` from 0 to 1.

    Texts that are null or contain no letters get ``und`` with confidence 0, as do all texts if the model
    is empty. Ties, such as texts in an unknown script, resolve to the first language alphabetically.
    """
    if model.table is not None:
        text = F.coalesce(sanitize_utf8(text_column), F.lit(""))
        digest = F.unhex(F.sha2(text, 256))
        texts = docs.select(digest.alias("digest"), text.alias("text"))
        predictions = materialize_with_cleanup(
            docs.sparkSession, partial(_predict_languages_by_join, texts, model)
        )
        return left_join_lookup(docs, predictions, {"digest": digest})

    @F.arrow_udf("language string, confidence double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict_languages(texts[chunk], model) for chunk in iter_chunks(texts)]
        )

    return expand_struct(docs, predict(sanitize_utf8(text_column)))


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    confidence = np.zeros(len(texts))
    if model.languages:
        words = _tokenize(texts)
        (vocabulary, word_ids), text_indices = words.vocabulary(), words.text_numbers()
        sums = np.stack(
            [
                np.bincount(text_indices, scores[word_ids], len(texts))
                for scores in model.word_scores(vocabulary).T
            ]
        )
        # Words within a text are highly correlated, so use sqrt(n) as the effective sample size of n words.
        logits = (sums - sums.max(axis=0)) / np.sqrt(np.maximum(words.counts, 1))
        has_letters = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        labels[has_letters] = np.array(model.languages, object)[
            sums.argmax(axis=0)[has_letters]
        ]
        confidence[has_letters] = 1 / np.exp(logits).sum(axis=0)[has_letters]
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), confidence], ["language", "confidence"]
    )


def _predict_languages_by_join(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``language`` and ``confidence`` per ``digest``, joining the model table for words not in memory."""
    in_memory_model = replace(model, table=None)

    @F.arrow_udf(
        "gains array<double>, missing array<struct<word string, count long>>, words long, lettered boolean"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_in_memory(texts[chunk], in_memory_model)
                for chunk in iter_chunks(texts)
            ]
        )

    scored = expand_struct(texts, score_texts("text")).drop("text")
    scored = store(scored.withColumn("row", F.monotonically_increasing_id()))
    missing_words = scored.select("row", F.inline("missing"))
    word_scores = _score_from_table(missing_words.select("word").distinct(), model)
    table_gains = join_lookup(
        missing_words.select("row", "count", F.xxhash64("word").alias("id")),
        word_scores,
        ["id"],
        "inner",
    )
    table_gains = table_gains.groupBy("row").agg(
        _aggregate_by_language(lambda gain: F.sum(gain * F.col("count")), model)
    )
    sums = F.coalesce(F.zip_with("gains", "added", lambda x, y: x + y), "gains")
    scored = join_lookup(
        scored.drop("missing"), table_gains.toDF("row", "added"), ["row"]
    ).withColumn("sums", sums)

    max_score = F.array_max("sums")
    temperature = F.sqrt(F.greatest("words", F.lit(1)))
    label = F.get(
        F.lit(list(model.languages)),
        F.array_position("sums", max_score).cast("int") - 1,
    )
    sum_exp = F.aggregate(
        "sums", F.lit(0.0), lambda acc, x: acc + F.exp((x - max_score) / temperature)
    )
    language = (
        F.when(F.col("lettered"), label).otherwise(UNDETERMINED).alias("language")
    )
    confidence = (
        F.when(F.col("lettered"), 1 / sum_exp).otherwise(0.0).alias("confidence")
    )
    return scored.select("digest", language, confidence).dropDuplicates(["digest"])


def _score_in_memory(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    """Return each text's summed ``gains`` for in-memory words, and its ``missing`` words with their counts."""
    words = _tokenize(texts)
    (vocabulary, word_ids), text_indices = words.vocabulary(), words.text_numbers()
    scores, hit_counts, _ = model.held_gains(vocabulary, _WHOLE_WORD)
    sums = np.stack(
        [np.bincount(text_indices, gains[word_ids], len(texts)) for gains in scores.T],
        axis=1,
        dtype=float,
    )
    missing = np.flatnonzero((hit_counts == 0)[word_ids])
    flat_indices, counts = np.unique(
        text_indices[missing] * len(vocabulary) + word_ids[missing], return_counts=True
    )
    text_indices, word_ids = np.divmod(flat_indices, len(vocabulary))
    word_counts = pa.StructArray.from_arrays(
        [vocabulary.take(word_ids), counts], ["word", "count"]
    )
    fields = {
        "gains": _matrix_to_list_array(sums),
        "missing": to_list_array(
            word_counts,
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        ),
        "words": words.counts,
        "lettered": pc.match_substring_regex(texts, r"\pL").fill_null(False),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _score_from_table(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``gains`` of distinct words, keyed by word hash as ``id``. Words with no known feature are omitted."""

    @F.arrow_udf("long")
    def hash_words(words: pa.Array) -> pa.Array:
        return pa.array(_extract_features(words, _WHOLE_WORD)[1])

    word_gains = model.table.filter(F.col("order") == _WHOLE_WORD).select(
        "key", "gains"
    )
    words, is_known = (
        join_lookup(words.withColumn("key", hash_words("word")), word_gains, ["key"]),
        F.col("gains").isNotNull(),
    )
    words = store(
        words.select(
            F.xxhash64("word").alias("id"),
            "gains",
            F.when(~is_known, F.col("word")).alias("word"),
        )
    )
    return (
        words.filter(is_known)
        .drop("word")
        .union(store(_score_with_backoff(words.filter(~is_known).drop("gains"), model)))
    )


def _score_with_backoff(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the mean ``gains`` per out-of-vocabulary word ``id``, using the highest order with any known n-grams.

    Only n-grams missing from memory are joined, and none shorter than the word's longest in-memory n-gram.
    """
    in_memory_model = replace(model, table=None)

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pending in batches:
            for order in _BACKOFF_ORDERS[1:]:
                sums, hit_counts, missing_keys = in_memory_model.held_gains(
                    pending["word"], order
                )
                columns = [
                    pending["id"],
                    np.full(len(hit_counts), order),
                    hit_counts,
                    _matrix_to_list_array(sums),
                    missing_keys,
                ]
                yield pa.record_batch(
                    columns, ["id", "order", "found", "gains", "missing"]
                )
                pending = pending.filter(hit_counts == 0)

    scored = words.mapInArrow(
        score_ngrams,
        "id long, order long, found long, gains array<double>, missing array<long>",
    )
    scored = store(scored)
    ngram_gains = model.table.filter(F.col("order") != _WHOLE_WORD).select(
        "key", "gains"
    )
    joined = join_lookup(
        scored.select("id", "order", F.explode("missing").alias("key")),
        ngram_gains,
        ["key"],
        "inner",
    )
    partial_sums = (
        scored.filter(F.col("found") > 0)
        .drop("missing")
        .union(joined.select("id", "order", F.lit(1), "gains"))
    )
    mean = _aggregate_by_language(
        lambda gain: F.sum(gain) / F.sum("found"), model
    ).cast("array<float>")
    means = partial_sums.groupBy("id", "order").agg(mean.alias("gains"))
    return means.groupBy("id").agg(F.max_by("gains", "order").alias("gains"))


def _aggregate_by_language(
    agg_func: Callable[[Column], Column], model: LanguageModel
) -> Column:
    return F.array(
        *(
            agg_func(F.col("gains")[index].cast("double"))
            for index in range(len(model.languages))
        )
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens of letters and combining marks."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")
    return Words.split(to_utf8_bytes(texts), NOT_ALPHABETIC)


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash key of every feature of the given order."""
    padded = Words.split(
        to_utf8_bytes(
            pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
        )
    )
    if order == _WHOLE_WORD:
        return np.arange(len(words)), padded.hashes().view(np.int64)
    word_indices, positions = ragged_indices(padded.stops - padded.starts + 3)
    byte_offsets = padded.starts[word_indices] - 1 + positions
    is_char_boundary = np.frombuffer(padded.data, np.uint8)[byte_offsets] & 0xC0 != 0x80
    word_indices = word_indices[is_char_boundary]
    byte_offsets = byte_offsets[is_char_boundary]
    ngram_starts = np.flatnonzero(word_indices[:-order] == word_indices[order:])
    hashes = span_hashes(
        padded.data, byte_offsets[ngram_starts], byte_offsets[ngram_starts + order]
    )
    return word_indices[ngram_starts], combine_hashes(hashes, np.array([order])).view(
        np.int64
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            tables = []
            for chunk in iter_chunks(texts):
                words, word_ids = _tokenize(texts[chunk]).vocabulary()
                counts = {
                    "language": pa.repeat(language, len(words)),
                    "word": words,
                    "count": np.bincount(word_ids),
                }
                tables.append(pa.table(counts))
            yield from sum_by_key(tables)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for order in _BACKOFF_ORDERS:
            word_indices, keys = _extract_features(batch["word"], order)
            languages = batch["language"].take(word_indices)
            counts = batch["count"].take(word_indices)
            orders = np.full(len(keys), order, np.int32)
            yield from sum_by_key(
                [
                    pa.table(
                        {
                            "language": languages,
                            "order": orders,
                            "key": keys,
                            "count": counts,
                        }
                    )
                ]
            )
