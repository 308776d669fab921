"""Score toxicity by the density of weighted lexicon matches, and learn such a lexicon from labels."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.errors import JobError
from passata.llm.arrays import flatten_list_array, run_offsets, sum_by_key
from passata.llm.frames import collect_at_most, store, sanitize_utf8
from passata.llm.lexicon import Matcher, normalize_leetspeak, normalize_text
from passata.llm.words import Words, iter_chunks

THRESHOLD = 0.7

# Benign English phrases containing a word that is abusive in other contexts.
HARMLESS_PHRASES = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

# Smoothing term added to the word count, so that a single match does not flag a very short text.
_PADDING_WORDS = 100
_STEM_LENGTHS = (5, 7)
# Candidate thresholds: minimum lift in toxic over clean texts, and minimum G-test statistic (p < 0.001).
_LEAST_LIFT, _LEAST_EVIDENCE = 4, 10.83
_L1_PENALTY = 0.01
_L2_PENALTY = 0.003
_SWEEPS = 40
_LONGEST_STEP = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (``stem*``), plus exception phrases in which matches are ignored.

    The log-odds that a text is toxic are ``bias`` plus the weighted sum of its matches per hundred words.
    """

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = HARMLESS_PHRASES


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed from each row's full text independently of other rows.

    Null and empty texts get the same score as any text with no matches.
    """
    return docs.withColumn(
        "toxicity", _toxicity_score(sanitize_utf8(text_column), lexicon)
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``."""
    return docs.filter(_toxicity_score(sanitize_utf8(text_column), lexicon) < threshold)


def learn_lexicon(
    examples: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    max_entries: int = 500_000,
    max_examples: int = 50_000,
    max_matches: int = 20_000_000,
) -> Lexicon:
    """Learn a lexicon from texts labelled 1 if toxic and 0 if not. Rows with a null label are ignored.

    Examples are deduplicated on text and label. Words and stems are counted over all examples, and
    those significantly associated with the toxic label become candidates. A logistic regression on a
    deterministic sample of at most ``max_examples`` then fits their weights, dropping candidates that
    merely co-occur with toxic terms. Unless both classes are present, the lexicon is empty and flags
    no text as toxic.

    The regression runs in driver memory, so the job fails if there are more than ``max_entries``
    candidates or more than ``max_matches`` matching (text, candidate) pairs in the sample.
    """
    labelled_df = examples.filter(F.col(label_column).isNotNull())
    labelled_df = labelled_df.select(
        sanitize_utf8(text_column).alias("text"),
        (F.col(label_column) == 1).alias("toxic"),
    )
    labelled_df = store(labelled_df.distinct())
    total_count, toxic_count = labelled_df.agg(
        F.count("*"), F.count_if("toxic")
    ).first()
    entries = (
        _select_candidate_entries(labelled_df, toxic_count / total_count, max_entries)
        if 0 < toxic_count < total_count
        else []
    )
    if not entries:
        return Lexicon({}, exceptions=exceptions)
    sample_df = labelled_df.withColumn("draw", F.xxhash64("text")).filter(
        F.pmod("draw", F.lit(total_count)) < max_examples
    )
    features_df = store(_extract_features(sample_df, entries, exceptions))
    if (features_df.agg(F.sum(F.size("entries"))).first()[0] or 0) > max_matches:
        raise JobError(
            f"there are more than {max_matches} matches of lexicon candidates in the sample"
        )
    weights, bias = _fit_weights(
        features_df.orderBy("draw", "toxic").limit(max_examples).toArrow(), len(entries)
    )
    return Lexicon(
        {entry: float(weight) for entry, weight in zip(entries, weights) if weight > 0},
        bias,
        exceptions,
    )


def _match_densities(matcher: Matcher, text: str | None) -> dict[int, float]:
    """Return the smoothed number of matches per hundred words, keyed by entry index."""
    text = normalize_text(text)
    match_counts = Counter(matcher.find(text))
    num_words = len(normalize_leetspeak(text).split()) if match_counts else 0
    return {
        entry: 100 * count / (num_words + _PADDING_WORDS)
        for entry, count in match_counts.items()
    }


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(list(lexicon.weights), lexicon.exceptions)
        weights = list(lexicon.weights.values())
        for texts in batches:
            text_densities = (
                _match_densities(matcher, value.as_py()) for value in texts
            )
            weighted_sums = [
                sum(weights[entry] * density for entry, density in densities.items())
                for densities in text_densities
            ]
            yield pa.array(_sigmoid(lexicon.bias + np.array(weighted_sums, float)))

    return toxicity_udf(text)


def _select_candidate_entries(
    labelled_df: DataFrame, toxic_fraction: float, limit: int
) -> list[str]:
    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sum_by_key(
                [
                    table
                    for chunk in iter_chunks(batch["text"])
                    for table in _count_document_frequencies(batch[chunk])
                ]
            )

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")

    def g_test_term(observed: Column, class_prior: float) -> Column:
        return F.when(
            observed > 0,
            2
            * observed
            * F.log(observed / ((toxic_count + clean_count) * class_prior)),
        ).otherwise(0.0)

    counts_df = labelled_df.mapInArrow(
        count_entries, "entry string, toxic long, clean long"
    )
    counts_df = counts_df.groupBy("entry").agg(
        F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean")
    )
    g_statistic = g_test_term(toxic_count, toxic_fraction) + g_test_term(
        clean_count, 1 - toxic_fraction
    )
    is_candidate = (
        toxic_count / toxic_fraction >= _LEAST_LIFT * clean_count / (1 - toxic_fraction)
    ) & (g_statistic >= _LEAST_EVIDENCE)
    candidates_df = counts_df.filter(is_candidate).select(
        "entry", g_statistic.alias("evidence")
    )
    candidate_rows = collect_at_most(candidates_df, limit, "lexicon candidates")
    return [
        row.entry
        for row in sorted(candidate_rows, key=lambda row: (-row.evidence, row.entry))
    ]


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield toxic and clean document frequencies: one table for words, then one per stem length."""
    words = Words.split(
        [
            normalize_leetspeak(normalize_text(text))
            for text in batch["text"].to_pylist()
        ]
    )
    (vocabulary, codes), row_indices, is_toxic = (
        words.vocabulary(),
        words.text_numbers(),
        np.asarray(batch["toxic"]),
    )
    term_arrays = [vocabulary]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        term_arrays.append(
            pc.if_else(
                pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None
            )
        )
    for encoded in map(pc.dictionary_encode, term_arrays):
        entry_indices = np.asarray(encoded.indices.fill_null(-1), np.int64)[codes]
        pairs = np.sort((entry_indices << 32 | row_indices)[entry_indices >= 0])
        pairs = pairs[run_offsets(pairs)[:-1]]
        counts = np.bincount(
            2 * (pairs >> 32) + is_toxic[pairs & 0xFFFFFFFF],
            minlength=2 * len(encoded.dictionary),
        )
        yield pa.table(
            {"entry": encoded.dictionary, "toxic": counts[1::2], "clean": counts[0::2]}
        )


def _extract_features(
    sample_df: DataFrame, entries: Sequence[str], exceptions: Sequence[str]
) -> DataFrame:
    @F.arrow_udf("map<int, double>")
    def densities_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(entries, exceptions)
        for texts in batches:
            yield pa.array(
                [_match_densities(matcher, text.as_py()) for text in texts],
                pa.map_(pa.int32(), pa.float64()),
            )

    matches_df = sample_df.select("draw", "toxic", densities_udf("text").alias("found"))
    return matches_df.select(
        "draw",
        "toxic",
        F.map_keys("found").alias("entries"),
        F.map_values("found").alias("densities"),
    )


def _fit_weights(features: pa.Table, num_entries: int) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression by coordinate descent with Newton steps."""
    labels = np.asarray(features["toxic"], float)
    (entry_indices, lengths), (densities, _) = flatten_list_array(
        features["entries"]
    ), flatten_list_array(features["densities"])
    order = np.argsort(entry_indices, kind="stable")
    split_points = np.searchsorted(entry_indices[order], np.arange(1, num_entries))
    row_indices = np.arange(len(labels))
    columns = list(
        zip(
            np.split(np.repeat(row_indices, lengths)[order], split_points),
            np.split(densities[order], split_points),
        )
    )
    # Fit the bias as a non-negative weight on a constant -1 feature, so a text with no matches is never toxic.
    columns.insert(0, (row_indices, np.full(len(labels), -1.0)))
    weights = np.zeros(len(columns))
    log_odds = np.zeros(len(labels))
    for _ in range(_SWEEPS):
        for i, (rows, values) in enumerate(columns):
            probabilities = _sigmoid(log_odds[rows])
            gradient = (
                values @ (labels[rows] - probabilities)
                - _L1_PENALTY
                - _L2_PENALTY * weights[i]
            )
            curvature = values**2 @ (probabilities * (1 - probabilities)) + _L2_PENALTY
            step = np.clip(
                gradient / curvature, -min(weights[i], _LONGEST_STEP), _LONGEST_STEP
            )
            weights[i] += step
            log_odds[rows] += step * values
    return weights[1:], -float(weights[0])
