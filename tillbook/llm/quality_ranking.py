"""A quality classifier trained on pairwise preferences with the Bradley-Terry model (1952).

A text's *strength* is a weighted sum of its features, and one text is preferred to another with probability
``sigmoid(difference in strength)``. The weights minimise the logistic loss on the feature differences of preference
pairs. Strengths only define a ranking, so the quality cutoff is set at a quantile of the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    distinct_per_row,
    to_list_array,
    offsets_to_row_indices,
    row_sums,
)
from tillbook.llm.samples import bounded_sample, get_valid_labels
from tillbook.llm.words import TokenizedTexts, byte_class, make_text_udf, hash_windows
from tillbook.sources.scratch import stage

QUALITY_THRESHOLD = 0.7

# Strengths are log odds quantised to a fixed grid, so a small histogram gives exact quantiles at any corpus size.
_STEP, _GREATEST_STRENGTH = 2**-10, 100.0
_NEWTON_STEPS = 25
_MIN_SPREAD = 0.05

_SENTENCE_END = byte_class(lambda byte: byte in b".!?")
_LETTER = byte_class(lambda byte: byte.isalpha() or not byte.isascii())
_BYTE_CLASSES = [
    byte_class(predicate)
    for predicate in (
        bytes.isupper,
        bytes.isdigit,
        b"!?".__contains__,
        b"#$%&*+<=>@\\^_`{|}~[]".__contains__,
    )
]


def _repeated_ngram_ratio(
    words: TokenizedTexts, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier n-gram in the same text."""
    text_indices = offsets_to_row_indices(words.bounds)
    starts = np.flatnonzero(
        text_indices[ngram_size - 1 :]
        == text_indices[: max(len(text_indices) - ngram_size + 1, 0)]
    )
    offsets = np.searchsorted(starts, words.bounds)
    distinct_counts = np.diff(
        distinct_per_row(hash_windows(hashes, starts, ngram_size), offsets)[1]
    )
    return (np.diff(offsets) - distinct_counts) / np.maximum(np.diff(offsets), 1)


def _extract_features(texts: list[bytes]) -> np.ndarray:
    """Return language-independent ratios between 0 and 1, plus their square roots as non-linear features."""
    words = TokenizedTexts(texts)
    word_counts = np.diff(words.bounds)
    hashes = words.hashes()
    line_starts = words.line_starts()
    line_offsets = np.searchsorted(line_starts, words.bounds)
    ends_sentence = words.flags(_SENTENCE_END)[words.ends - 1]
    unterminated_lines = ~ends_sentence[np.append(line_starts, len(words))[1:] - 1]
    word_lengths = words.ends - words.starts
    word_flags = (
        ~words.flags(_LETTER)[words.starts],
        ends_sentence,
        word_lengths <= 3,
        word_lengths > 24,
    )
    ratios = np.stack(
        [
            *(
                row_sums(words.flags(char_class), words.text_starts)
                / np.diff(words.text_starts)
                for char_class in _BYTE_CLASSES
            ),
            *(
                row_sums(flags, words.bounds) / np.maximum(word_counts, 1)
                for flags in word_flags
            ),
            *(
                _repeated_ngram_ratio(words, hashes, ngram_size)
                for ngram_size in (1, 2, 5)
            ),
            row_sums(unterminated_lines, line_offsets)
            / np.maximum(np.diff(line_offsets), 1),
            np.diff(line_offsets) / np.maximum(word_counts, 1),
            word_counts / (word_counts + 200),
        ],
        axis=1,
    )
    return np.hstack((ratios, np.sqrt(ratios))).astype(np.float32)


def fit_bradley_terry(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights by Newton's method, minimising mean logistic loss on winner-minus-loser rows with an L2 ``penalty``."""
    weights = np.zeros(differences.shape[1])
    num_pairs = max(len(differences), 1)
    for _ in range(_NEWTON_STEPS):
        error_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        neg_gradient = differences.T @ error_prob / num_pairs - penalty * weights
        hessian = differences.T * (
            error_prob * (1 - error_prob)
        ) @ differences / num_pairs + penalty * np.eye(len(weights))
        weights += np.linalg.solve(hessian, neg_gradient)
    return weights


def preferences_from_labels(
    labels: DataFrame, max_examples: int = 20_000, opponents: int = 4
) -> DataFrame:
    """Build ``winner_id`` and ``loser_id`` pairs from at most ``max_examples`` documents with a ``quality`` of 1 or 0.

    Each majority-class document is paired with ``opponents`` minority-class documents, so pairs grow only linearly.
    """
    sample = bounded_sample(
        get_valid_labels(labels, "quality"), max_examples, "doc_id"
    ).toArrow()
    ids = sample["doc_id"].to_numpy().astype(np.int64)
    is_positive = sample["label"].to_numpy() == 1
    rng = np.random.default_rng(0)
    num_pairs = (
        opponents * max(is_positive.sum(), (~is_positive).sum())
        if 0 < is_positive.sum() < len(is_positive)
        else 0
    )
    winners, losers = (
        rng.permutation(np.resize(class_ids, num_pairs))
        for class_ids in (ids[is_positive], ids[~is_positive])
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner_id": winners, "loser_id": losers})
    )


@dataclass(frozen=True)
class QualityRanker:
    weights: np.ndarray

    def strengths(self, documents: DataFrame) -> DataFrame:
        """Return a materialised DataFrame of ``doc_id`` and ``strength``, one row per input row, with no other columns.

        Texts are not truncated, and null text is ranked as empty text.
        """
        weights = self.weights

        def compute_strengths(texts: list[bytes]) -> pa.Array:
            raw_strengths = np.clip(
                (_extract_features(texts) * weights).sum(axis=1),
                -_GREATEST_STRENGTH,
                _GREATEST_STRENGTH,
            )
            return pa.array(np.floor(raw_strengths / _STEP) * _STEP)

        return stage(
            documents.select(
                "doc_id",
                make_text_udf(compute_strengths, "double")("text").alias("strength"),
            )
        )


def fit_quality_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 80_000,
    penalty: float = 1e-3,
) -> QualityRanker:
    """Train a ranker on at most ``max_pairs`` rows of ``winner_id`` and ``loser_id``, using text features only.

    Pairs that reference a missing document are skipped. With no pairs, all texts get the same strength.
    """
    num_features = _extract_features([]).shape[1]

    def vectorize(texts: list[bytes]) -> pa.Array:
        return to_list_array(
            _extract_features(texts).ravel(), num_features * np.arange(len(texts) + 1)
        )

    sample = bounded_sample(
        preferences.select("winner_id", "loser_id").dropna(),
        max_pairs,
        "winner_id",
        "loser_id",
    )
    pairs = np.stack(
        [column.to_numpy().astype(np.int64) for column in sample.toArrow().columns]
    )
    referenced_ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pairs)})
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(referenced_ids), "doc_id"
    )
    features_df = texts.select(
        "doc_id", make_text_udf(vectorize, "array<float>")("text").alias("features")
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(table):
        return QualityRanker(np.zeros(num_features))

    ids = table["doc_id"].to_numpy()
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, num_features)
    winners, losers = np.searchsorted(ids, pairs[:, np.isin(pairs, ids).all(axis=0)])
    feature_std = np.maximum(features.std(axis=0, dtype=float), _MIN_SPREAD)
    return QualityRanker(
        fit_bradley_terry((features[winners] - features[losers]) / feature_std, penalty)
        / feature_std
    )


def find_best_drop_fraction(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of ``strengths`` whose cutoff misclassifies the fewest ``quality`` labels, or 0 if unlabelled.

    Ties are broken by taking the cutoff midway in strength, which maximises the margin to both classes.
    """
    labelled = strengths.join(get_valid_labels(labels, "quality"), "doc_id", "left")
    count_exprs = (
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.count_if(F.col("label") == 0),
    )
    histogram = (
        labelled.groupBy("strength").agg(*count_exprs).toArrow().sort_by("strength")
    )
    values, doc_counts, positive_counts, negative_counts = (
        column.to_numpy() for column in histogram.columns
    )
    errors = np.cumsum(positive_counts - negative_counts)
    if errors.min(initial=0) == 0:
        return 0.0
    best_indices = np.flatnonzero(errors == errors.min())
    cutoff = (
        values[best_indices[0]] + values[min(best_indices[-1] + 1, len(values) - 1)]
    ) / 2
    return float(
        doc_counts[: best_indices[values[best_indices] <= cutoff][-1] + 1].sum()
        / doc_counts.sum()
    )


def apply_quantile_cutoff(strengths: DataFrame, drop_fraction: float) -> DataFrame:
    """Mark the lowest-ranked ``drop_fraction`` of rows as not ``kept``. Rows tied across the cutoff are all kept.

    Also adds a ``score`` between 0 and 1: the probability of being preferred to a fixed reference strength, chosen so
    that a row scores at least ``QUALITY_THRESHOLD`` if and only if it is kept.
    """
    if not 0 <= drop_fraction <= 1:
        raise ValueError("The share to drop must be between 0 and 1.")
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    values = histogram["strength"].to_numpy()
    counts = histogram["count"].to_numpy()
    cutoff_index = np.searchsorted(
        np.cumsum(counts), round(drop_fraction * counts.sum()), "right"
    )
    padded_values = (
        np.concatenate((values[:1] - _STEP, values, values[-1:] + _STEP))
        if len(values)
        else np.zeros(2)
    )
    reference_strength = float(
        padded_values[cutoff_index : cutoff_index + 2].mean()
    ) - math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
    scored = strengths.withColumn(
        "score", 1 / (1 + F.exp(reference_strength - F.col("strength")))
    )
    return scored.withColumn("kept", F.col("score") >= QUALITY_THRESHOLD)
