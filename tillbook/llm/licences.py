"""Detect licence notices with a paragraph classifier and confirm them by template matching.

The classifier is a multinomial logistic regression on binary unigram and bigram features. Its classes are the
licence families and *unknown*. The families are trained on synthetic notices, both standalone and combined with
corpus paragraphs. The unknown class is trained on a sample of those paragraphs and on hard negatives that resemble
notices. A holdout set is then used to calibrate the confidence and the bias of the unknown class.

A paragraph may mention several licences, so once a template confirms a prediction, the matched words are masked and
the rest of the paragraph is classified again.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    lookup_sorted,
    offsets_to_row_indices,
    concat_ranges,
    to_struct_array,
)
from tillbook.llm.licence_notices import (
    LICENCE_FAMILIES,
    UNKNOWN_FAMILY,
    generate_training_examples,
    get_templates,
)
from tillbook.llm.samples import bounded_sample
from tillbook.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    byte_class,
    make_text_udf,
    hash_windows,
)

_CLASSES = (*LICENCE_FAMILIES, UNKNOWN_FAMILY)
_EXAMPLES_PER_FAMILY = 200
_MAX_BACKGROUND_LENGTH = 4000
_STEPS, _STEP_SIZE, _PENALTY = 80, 0.3, 1e-5
_LINE_BREAK = byte_class(b"\n".__eq__)
_SENTENCE_END = byte_class(b".!?".__contains__)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "paragraph": pa.int64(),
        "family": pa.string(),
        "probability": "f8",
        "similarity": "f8",
    }
)
_MATCHES_TYPE = "array<struct<paragraph: bigint, family: string, probability: double, similarity: double>>"


def _tokenize(texts: Sequence[bytes]) -> TokenizedTexts:
    return TokenizedTexts(texts, ALPHANUMERIC, lower=True)


def _find_paragraph_starts(words: TokenizedTexts) -> np.ndarray:
    """Return the index of the first word of each text, and of each line after a sentence end or a line with no words."""
    line_starts = words.line_starts()

    def count_since_previous_word(char_class: bytes) -> np.ndarray:
        positions = np.flatnonzero(words.flags(char_class))
        return np.searchsorted(positions, words.starts[line_starts]) - np.searchsorted(
            positions, words.ends[line_starts - 1]
        )

    is_paragraph_break = (count_since_previous_word(_SENTENCE_END) > 0) | (
        count_since_previous_word(_LINE_BREAK) > 1
    )
    return line_starts[is_paragraph_break | np.isin(line_starts, words.bounds)]


def _hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram hashes for rows of word hashes, along with the row index of each n-gram."""
    rows = offsets_to_row_indices(offsets)
    bigram_starts = np.flatnonzero(rows[1:] == rows[:-1])
    return np.concatenate(
        (hashes, hash_windows(hashes, bigram_starts, 2))
    ), np.concatenate((rows, rows[bigram_starts]))


def _vocabulary(texts: Sequence[str]) -> np.ndarray:
    words = _tokenize([text.encode() for text in texts])
    return np.sort(np.unique(_hash_ngrams(words.hashes(), words.bounds)[0]))


@dataclass(frozen=True)
class _Presence:
    """A sparse binary matrix of n-gram presence per row. The last column is a constant intercept term."""

    columns: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray
    ) -> "_Presence":
        hashes, rows = _hash_ngrams(word_hashes, offsets)
        in_vocabulary, columns = lookup_sorted(vocabulary, hashes)
        intercept_cells = np.arange(len(offsets) - 1) << 32 | len(vocabulary)
        cells = np.sort(
            np.concatenate((rows[in_vocabulary] << 32 | columns, intercept_cells))
        )
        rows, columns = np.divmod(cells[np.diff(cells, prepend=-1) > 0], 2**32)
        return cls(columns, np.searchsorted(rows, np.arange(len(offsets))))

    @classmethod
    def of_texts(cls, texts: Sequence[str], vocabulary: np.ndarray) -> "_Presence":
        words = _tokenize([text.encode() for text in texts])
        return cls.of(words.hashes(), words.bounds, vocabulary)

    def row(self, index: int) -> np.ndarray:
        return self.columns[self.bounds[index] : self.bounds[index + 1] - 1]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns], self.bounds[:-1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_weights(features: _Presence, labels: np.ndarray, width: int) -> np.ndarray:
    """Minimise L2-regularised cross entropy by gradient descent with momentum, scaling steps by n-gram frequency."""
    column_order = np.argsort(features.columns, kind="stable")
    active_columns, column_starts, counts = np.unique(
        features.columns[column_order], return_index=True, return_counts=True
    )
    rows = offsets_to_row_indices(features.bounds)[column_order]
    weights = np.zeros((width, len(_CLASSES)), np.float32)
    velocity = np.zeros_like(weights[active_columns])
    for _ in range(_STEPS):
        errors = _softmax(features.times(weights))
        errors[np.arange(len(labels)), labels] -= 1
        gradients = (
            np.add.reduceat(errors[rows], column_starts)
            + _PENALTY * len(labels) * weights[active_columns]
        )
        velocity = 0.9 * velocity - _STEP_SIZE * gradients / (counts[:, None] + 10)
        weights[active_columns] += velocity
    return weights


def _calibrate_weights(
    weights: np.ndarray, features: _Presence, labels: np.ndarray
) -> np.ndarray:
    """Apply temperature scaling and shift the unknown class's bias to minimise holdout loss (Guo et al., 2017)."""
    logits = features.times(weights)
    is_unknown = np.array(_CLASSES) == UNKNOWN_FAMILY

    def loss(params: tuple[float, float]) -> float:
        probabilities = _softmax(params[0] * logits + params[1] * is_unknown)
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    scale, shift = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-3, 3, 13)), key=loss
    )
    weights = weights * np.float32(scale)
    weights[-1] += shift * is_unknown
    return weights


class _TemplateIndex:
    """The templates of each licence family, stored as sets of n-grams."""

    def __init__(self, vocabulary: np.ndarray):
        self._sets = {}
        for family in LICENCE_FAMILIES:
            features = _Presence.of_texts(get_templates(family), vocabulary)
            self._sets[family] = [
                frozenset(features.row(i).tolist())
                for i in range(len(get_templates(family)))
            ]

    def closest(
        self, ngrams: np.ndarray, *families: str
    ) -> tuple[float, frozenset[int]]:
        """Return the highest fraction of a template's n-grams found in ``ngrams``, and that template (longest on ties)."""
        paragraph_ngrams = set(ngrams.tolist())
        templates = (template for family in families for template in self._sets[family])
        matches = (
            (len(template & paragraph_ngrams) / len(template), template)
            for template in templates
        )
        return max(matches, key=lambda match: (match[0], len(match[1])))


def _mask_template_words(hashes: np.ndarray, template_hashes: np.ndarray) -> bool:
    """Zero out, in place, words matching a template bigram or a single-word template. Return whether any matched."""
    if len(template_hashes) == 1:
        positions = np.flatnonzero(hashes == template_hashes)
    else:
        bigram_starts = np.flatnonzero(
            np.isin(
                hash_windows(hashes, np.arange(len(hashes) - 1), 2), template_hashes
            )
        )
        positions = np.concatenate((bigram_starts, bigram_starts + 1))
    hashes[positions] = 0
    return len(positions) > 0


@dataclass(frozen=True)
class LicenceClassifier:
    vocabulary: np.ndarray
    weights: np.ndarray
    wordings: _TemplateIndex

    def _predictions(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        min_probability: float,
        min_similarity: float,
    ) -> Iterator[tuple[int, str, float, float]]:
        """Yield (paragraph, family, probability, similarity) for full paragraphs, then again after masking matches."""
        pending = np.arange(len(offsets) - 1)
        is_first_pass = True
        while len(pending):
            lengths = np.diff(offsets)[pending]
            features = _Presence.of(
                hashes[concat_ranges(offsets[pending], lengths)],
                lengths_to_offsets(lengths),
                self.vocabulary,
            )
            probabilities = _softmax(features.times(self.weights))[:, :-1]
            masked_rows = []
            for row in np.flatnonzero(probabilities.sum(axis=1) >= min_probability):
                index = pending[row]
                family = LICENCE_FAMILIES[probabilities[row].argmax()]
                similarity, template = self.wordings.closest(features.row(row), family)
                is_confirmed = similarity >= min_similarity
                paragraph_hashes = hashes[offsets[index] : offsets[index + 1]]
                if is_confirmed or is_first_pass:
                    yield index, family, float(probabilities[row].max()), similarity
                if is_confirmed and _mask_template_words(
                    paragraph_hashes, self.vocabulary[list(template)]
                ):
                    masked_rows.append(row)
            pending = pending[masked_rows]
            is_first_pass = False

    def _findings(
        self, texts: list[bytes], min_probability: float, min_similarity: float
    ) -> pa.Array:
        words = _tokenize(texts)
        paragraph_starts = _find_paragraph_starts(words)
        offsets = np.searchsorted(paragraph_starts, words.bounds)
        unique_predictions = {}
        paragraphs = words.hashes(), np.append(paragraph_starts, len(words))
        for prediction in self._predictions(
            *paragraphs, min_probability, min_similarity
        ):
            unique_predictions.setdefault(prediction[:2], prediction)
        notices = sorted(
            unique_predictions.values(), key=lambda prediction: prediction[0]
        )
        batch_indices = np.array([notice[0] for notice in notices], np.int64)
        local_indices = (
            batch_indices
            - offsets[np.searchsorted(offsets, batch_indices, "right") - 1]
        )
        findings = pa.array(
            [(index, *notice[1:]) for index, notice in zip(local_indices, notices)],
            _MATCH_ARROW_TYPE,
        )
        return to_struct_array(
            n_paragraphs=np.diff(offsets),
            findings=to_list_array(findings, np.searchsorted(batch_indices, offsets)),
        )

    def scan(
        self,
        documents: DataFrame,
        min_probability: float = 0.5,
        min_similarity: float = 0.8,
    ) -> DataFrame:
        """Classify every paragraph in the scan stage, without a shuffle.

        A line break ends a paragraph unless it falls mid-sentence, so a line-wrapped notice stays one paragraph.
        Returns all input rows, including duplicates, with these columns added or overwritten:

        - ``n_paragraphs``: the paragraph count, zero for null or empty text.
        - ``findings``: each ``paragraph`` (0-based) classified as a notice with at least ``min_probability``, with its
          most likely ``family``, that family's ``probability``, and the ``similarity`` to its closest template.
          Additional families in the same paragraph follow, once each, if they reach ``min_similarity``.
        - ``licences``: the sorted, distinct families of the findings that reach ``min_similarity``.
        - ``licence``: the family of the first such finding, or ``unknown``.
        """
        findings_udf = make_text_udf(
            lambda texts: self._findings(texts, min_probability, min_similarity),
            f"struct<n_paragraphs: bigint, findings: {_MATCHES_TYPE}>",
        )
        result = F.col("findings")
        confirmed_families = F.filter(
            result["findings"], lambda finding: finding["similarity"] >= min_similarity
        )["family"]
        return documents.withColumn("findings", findings_udf("text")).withColumns(
            {
                "findings": result["findings"],
                "n_paragraphs": result["n_paragraphs"],
                "licences": F.sort_array(F.array_distinct(confirmed_families)),
                "licence": F.coalesce(
                    F.get(confirmed_families, 0), F.lit(UNKNOWN_FAMILY)
                ),
            }
        )


def _sample_background_paragraphs(documents: DataFrame, limit: int) -> list[str]:
    """Sample one non-empty paragraph within the length limit from each of at most ``limit`` documents."""
    lines = F.filter(
        F.split("text", "\n"),
        lambda line: F.length(line).between(1, _MAX_BACKGROUND_LENGTH),
    )
    min_hash_line = F.array_min(
        F.transform(
            lines, lambda line: F.struct(F.xxhash64(line, "doc_id"), line.alias("line"))
        )
    )
    paragraphs = documents.select("doc_id", min_hash_line["line"].alias("paragraph"))
    return [
        row.paragraph
        for row in bounded_sample(paragraphs, limit, "doc_id").collect()
        if row.paragraph
    ]


def fit_licence_classifier(
    documents: DataFrame, max_paragraphs: int = 3000, seed: int = 0
) -> LicenceClassifier:
    """Train on synthetic notices and at most ``max_paragraphs`` paragraphs from ``documents``, which may be empty.

    Sampled paragraphs that match a known template are excluded, so real notices are not labelled as unknown.
    """
    rng = random.Random(seed)
    notices = list(generate_training_examples(_EXAMPLES_PER_FAMILY, rng))
    vocabulary = _vocabulary(
        [text for text, _ in notices]
        + [text for family in LICENCE_FAMILIES for text in get_templates(family)]
    )
    template_index = _TemplateIndex(vocabulary)

    paragraphs = _sample_background_paragraphs(documents, max_paragraphs)
    features = _Presence.of_texts(paragraphs, vocabulary)
    negatives = [
        "",
        *(
            text
            for i, text in enumerate(paragraphs)
            if template_index.closest(features.row(i), *LICENCE_FAMILIES)[0] < 0.8
        ),
    ]
    examples = [
        (f"{text} {rng.choice(negatives)}" if rng.random() < 0.4 else text, family)
        for text, family in notices
    ]
    examples += [
        (text, UNKNOWN_FAMILY) for text in [*negatives, *[""] * _EXAMPLES_PER_FAMILY]
    ]
    rng.shuffle(examples)

    def vectorize(split: list[tuple[str, str]]) -> tuple[_Presence, np.ndarray]:
        texts, families = zip(*split)
        return _Presence.of_texts(texts, vocabulary), np.array(
            [_CLASSES.index(family) for family in families]
        )

    holdout_size = len(examples) // 5
    weights = _fit_weights(
        *vectorize(examples[holdout_size:]), width=len(vocabulary) + 1
    )
    return LicenceClassifier(
        vocabulary,
        _calibrate_weights(weights, *vectorize(examples[:holdout_size])),
        template_index,
    )
