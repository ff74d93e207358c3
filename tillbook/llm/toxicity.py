"""Toxicity scoring with calibrated gradient-boosted trees over dense features.

Features include the density of lexicon matches, their proximity to second-person pronouns, and the rates of uppercase
letters, punctuation and obfuscated spellings. A small English lexicon is built in. Additional lexicons of whole words
and stems are learned from the labelled texts, so the model adapts to the languages and slang of its corpus.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_list_array,
    lookup_sorted,
    offsets_to_row_indices,
    row_sums,
)
from tillbook.llm.boosting import CalibratedTrees
from tillbook.llm.samples import bounded_sample, get_valid_labels
from tillbook.llm.words import (
    TokenizedTexts,
    byte_class,
    mix64,
    make_text_udf,
    iter_utf8_slices,
    hash_windows,
)
from tillbook.sources.scratch import Workspace

_log = logging.getLogger(__name__)

TOXICITY_THRESHOLD = 0.7

# Common English insults and swear words.
INSULTS = """asshole bastard bitch clown crap creep dickhead disgusting dumb dumbass freak fuck fucker fucking hate
    idiot idiotic idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag shit stupid trash ugly
    vermin wanker worthless"""
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """you your yours yourself yourselves u ur du dich dir dein deine euch tu toi te ton ta tes vous votre
    vos tú ti tus usted ustedes vosotros"""
# Leetspeak characters used to evade filters, and the letters they replace.
DISGUISES = b"013457@$*"
DISGUISED_LETTERS = b"oieastasu"

# Stem lengths in bytes. Only short stems get their own density features, since longer terms miss unseen word forms.
_SHORT_STEMS, _LONG_STEMS = (4, 5, 6), (7, 8)
# Document frequency counting modes: the term occurs anywhere in a text, or makes up a prominent share of its words.
_ANYWHERE, _PROMINENT = _WAYS = range(2)
_PROMINENCE_THRESHOLD = 0.01
_MIN_EXPLAINING_INSULTS = 2
# One entry per learned lexicon: (counting mode, minimum number of toxic texts, minimum lift over clean texts).
_EVIDENCE_THRESHOLDS = (
    (_PROMINENT, 2, 20),
    (_PROMINENT, 3, 60),
    (_ANYWHERE, 3, 60),
    (_ANYWHERE, 8, 60),
    (_ANYWHERE, 4, 4),
)
_PROXIMITY_WINDOW = 5
_SHORT_TEXT_WORDS = 20

_WORD_BYTES = byte_class(
    lambda byte: byte.isalnum() or not byte.isascii() or byte in DISGUISES
)
_DEOBFUSCATION_TABLE = bytes.maketrans(DISGUISES, DISGUISED_LETTERS)
_DISGUISE = byte_class(lambda byte: byte in DISGUISES)
_LETTER = byte_class(bytes.isalpha)
_STYLE_BYTE_CLASSES = [
    byte_class(predicate)
    for predicate in (bytes.isupper, b"!".__eq__, b"?".__eq__, b"#%&*@$^~".__contains__)
]


def _tokenize_normalised(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts(
        [text.translate(_DEOBFUSCATION_TABLE) for text in texts],
        _WORD_BYTES,
        lower=True,
    )


def _hash_word_list(word_list: str) -> np.ndarray:
    return np.sort(_tokenize_normalised([word_list.encode()]).hashes())


_INSULTS = _hash_word_list(INSULTS)
_SECOND_PERSON = _hash_word_list(SECOND_PERSON_PRONOUNS)


def _hash_terms(words: TokenizedTexts) -> list[np.ndarray]:
    """Return one array of word hashes per term type: stems in order of increasing length, then whole words."""
    return [*words.stems(_SHORT_STEMS + _LONG_STEMS), words.hashes()]


def _flag_term_occurrences(
    terms: np.ndarray, bounds: np.ndarray, insult_positions: np.ndarray, label: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word mask per counting mode in ``_WAYS``, and the first position of each distinct (text, term) pair.

    A mask marks the words whose text counts towards the term's document frequency. Incidental words in a long text
    are not prominent, nor is any word in a toxic text that has enough built-in insults to explain its label.
    """
    text_indices = offsets_to_row_indices(bounds)
    keys = terms + mix64(text_indices.view(np.uint64))
    _, first_positions, inverse, term_counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    is_explained = (
        label * np.diff(np.searchsorted(insult_positions, bounds))
        >= _MIN_EXPLAINING_INSULTS
    )
    is_prominent = (
        term_counts[inverse]
        >= np.where(is_explained, np.inf, _PROMINENCE_THRESHOLD * np.diff(bounds))[
            text_indices
        ]
    )
    return np.stack((np.ones_like(is_prominent), is_prominent)), first_positions


@dataclass(frozen=True)
class _Lexicon:
    """Term statistics that define the learned lexicons.

    ``terms`` holds the sorted term hashes, ``votes`` the document frequencies indexed by label, counting mode and
    term, and ``texts`` the number of training texts per label.
    """

    terms: np.ndarray
    votes: np.ndarray
    texts: np.ndarray

    def hits(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        insult_positions: np.ndarray,
        label: int | None,
    ) -> list[np.ndarray]:
        """Return the positions of the matching terms for each lexicon.

        Training texts, which have a ``label``, use leave-one-out counts to prevent target leakage. Otherwise their
        rare words would reveal the label and the trees would overfit to the lexicon features.
        """
        positions, term_indices = lookup_sorted(self.terms, terms)
        doc_freqs = self.votes[:, :, term_indices]
        if label is not None:
            doc_freqs[label] -= _flag_term_occurrences(
                terms, bounds, insult_positions, label
            )[0][:, positions]
        (clean_freqs, toxic_freqs), (num_clean, num_toxic) = doc_freqs, self.texts
        return [
            positions[
                (toxic_freqs[mode] >= min_count)
                & (
                    toxic_freqs[mode] * num_clean
                    >= min_lift * clean_freqs[mode] * num_toxic
                )
            ]
            for mode, min_count, min_lift in _EVIDENCE_THRESHOLDS
        ]


def _second_person_features(
    hits: np.ndarray, pronoun_positions: np.ndarray, bounds: np.ndarray
) -> list[np.ndarray]:
    """Return each text's number of hits near a pronoun and its highest hit-to-pronoun proximity, from 0 (none) to 1."""
    text_indices = np.searchsorted(bounds, hits, "right") - 1
    padded_positions = np.concatenate(([-1], pronoun_positions, [bounds[-1]]))
    next_indices = np.searchsorted(padded_positions, hits)
    distances = np.minimum(
        np.where(
            padded_positions[next_indices - 1] >= bounds[text_indices],
            hits - padded_positions[next_indices - 1],
            np.inf,
        ),
        np.where(
            padded_positions[next_indices] < bounds[text_indices + 1],
            padded_positions[next_indices] - hits,
            np.inf,
        ),
    )
    proximity = np.zeros(len(bounds) - 1)
    np.maximum.at(proximity, text_indices, 1 / np.maximum(distances, 1))
    return [
        np.bincount(
            text_indices[distances <= _PROXIMITY_WINDOW], minlength=len(proximity)
        ),
        proximity,
    ]


def _spelling_features(raw_words: TokenizedTexts, hits: np.ndarray) -> list[np.ndarray]:
    """Return the spelling features of each text.

    These are the rates of uppercase letters, punctuation, repeated letters, obfuscated words and spaced-out words,
    followed by the number of obfuscated hits.
    """
    data = np.frombuffer(raw_words.data, np.uint8)
    is_letter = raw_words.flags(_LETTER)
    is_repeated = is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    style_masks = [*map(raw_words.flags, _STYLE_BYTE_CLASSES), is_repeated]
    rates = [
        row_sums(mask, raw_words.text_starts) / np.diff(raw_words.text_starts)
        for mask in style_masks
    ]

    leet_positions = np.flatnonzero(raw_words.flags(_DISGUISE))
    leet_positions = leet_positions[
        is_letter[leet_positions - 1] | is_letter[leet_positions + 1]
    ]
    is_obfuscated = np.zeros(len(raw_words), bool)
    is_obfuscated[np.searchsorted(raw_words.starts, leet_positions, "right") - 1] = True
    is_spaced = np.append(raw_words.ends - raw_words.starts == 1, False)
    is_spaced[1:] &= is_spaced[:-1]
    is_spaced[raw_words.bounds] = False
    rates += [
        row_sums(mask, raw_words.bounds) / (np.diff(raw_words.bounds) + 1)
        for mask in (is_obfuscated, is_spaced)
    ]
    return [
        *rates,
        np.diff(np.searchsorted(hits[is_obfuscated[hits]], raw_words.bounds)),
    ]


def _extract_features(
    texts: list[bytes], lexicon: _Lexicon, training_label: int | None = None
) -> np.ndarray:
    words = _tokenize_normalised(texts)
    hashes_by_type = _hash_terms(words)
    insult_positions = lookup_sorted(_INSULTS, hashes_by_type[-1])[0]
    hits_by_type = [
        lexicon.hits(hashes, words.bounds, insult_positions, training_label)
        for hashes in hashes_by_type
    ]
    merged_hits = [
        np.flatnonzero(np.bincount(np.concatenate((insult_positions, *hits))))
        for hits in zip(*hits_by_type)
    ]

    def count_per_text(hits: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(hits, words.bounds))

    smoothed_lengths = np.diff(words.bounds) + _SHORT_TEXT_WORDS
    pronoun_positions = lookup_sorted(_SECOND_PERSON, hashes_by_type[-1])[0]
    # Put the broadest lexicons first so that the trees prefer them when a narrower one splits no better.
    columns = [
        *(count_per_text(hits) / smoothed_lengths for hits in merged_hits),
        # Spurious hits grow with text length; square-root scaling still detects a few insults in a very long text.
        *(
            count_per_text(hits) / np.sqrt(smoothed_lengths)
            for hits in (*merged_hits, insult_positions)
        ),
        *(
            count_per_text(hits) / smoothed_lengths
            for type_hits in ([insult_positions], *hits_by_type[: len(_SHORT_STEMS)])
            for hits in type_hits
        ),
        *(
            column
            for hits in merged_hits
            for column in _second_person_features(hits, pronoun_positions, words.bounds)
        ),
        *_spelling_features(TokenizedTexts(texts, _WORD_BYTES), merged_hits[0]),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def _compute_minhash(texts: list[bytes]) -> pa.Array:
    """Return a MinHash of each text's five-word shingles for near-duplicate detection, or null if it has none."""
    words = TokenizedTexts(texts, lower=True)
    text_indices = offsets_to_row_indices(words.bounds)
    starts = np.flatnonzero(text_indices[4:] == text_indices[:-4])
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        text_indices[starts],
        hash_windows(words.hashes(), starts, 5).view(np.int64),
    )
    return pa.array(min_hashes, mask=np.diff(words.bounds) < 5)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them, so rare words in a much-duplicated text are not learned as insults."""
    sampled_labels = F.broadcast(
        bounded_sample(get_valid_labels(labels, "toxic"), max_examples, "doc_id")
    )
    labelled_texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(sampled_labels, "doc_id")
    labelled_texts = labelled_texts.withColumn(
        "family", make_text_udf(_compute_minhash, "long")("text")
    )
    duplicate_groups = labelled_texts.groupBy(
        "label", F.coalesce("family", F.xxhash64("text")).alias("family")
    )
    return duplicate_groups.agg(F.min("text").alias("text"))


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, label in ((batch, label) for batch in batches for label in (0, 1)):
        for texts in iter_utf8_slices(
            batch["text"].filter(pc.equal(batch["label"], label))
        ):
            words = _tokenize_normalised(texts)
            hashes_by_type = _hash_terms(words)
            insult_positions = lookup_sorted(_INSULTS, hashes_by_type[-1])[0]
            for hashes in hashes_by_type:
                masks, first_positions = _flag_term_occurrences(
                    hashes, words.bounds, insult_positions, label
                )
                terms, inverse = np.unique(
                    hashes[first_positions].view(np.int64), return_inverse=True
                )
                doc_freqs = (
                    np.bincount(
                        inverse[masks[mode, first_positions]], minlength=len(terms)
                    )
                    for mode in _WAYS
                )
                columns = [terms, np.full(len(terms), label), *doc_freqs]
                yield pa.record_batch(
                    columns, ["term", "label", "anywhere", "prominent"]
                )


def _fit_lexicon(examples: DataFrame) -> _Lexicon:
    label_counts = dict(examples.groupBy("label").count().collect())
    num_clean = label_counts.get(0, 0)
    num_toxic = label_counts.get(1, 0)
    if not (num_clean and num_toxic):
        _log.warning(
            "With %d clean and %d toxic examples, every text gets the same score",
            num_clean,
            num_toxic,
        )
    schema = "term long, label long, anywhere long, prominent long"
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_term_occurrences, schema
    )
    clean_freqs, toxic_freqs = (
        [
            F.sum(F.when(F.col("label") == label, F.col(mode)).otherwise(0))
            for mode in ("anywhere", "prominent")
        ]
        for label in (0, 1)
    )
    # Subtract one from the clean count to keep terms that only qualify when a clean training text is left out.
    selection_conditions = (
        (toxic_freqs[mode] >= min_count)
        & (
            toxic_freqs[mode] * num_clean
            >= min_lift * (clean_freqs[mode] - 1) * num_toxic
        )
        for mode, min_count, min_lift in _EVIDENCE_THRESHOLDS
    )
    term_stats = partial_counts.groupBy("term").agg(
        F.array(*clean_freqs, *toxic_freqs).alias("votes"),
        reduce(or_, selection_conditions).alias("telling"),
    )
    selected_terms = term_stats.filter("telling").toArrow()
    terms = selected_terms["term"].to_numpy().view(np.uint64)
    sort_order = np.argsort(terms)
    doc_freqs = (
        pc.list_flatten(selected_terms["votes"])
        .to_numpy()
        .reshape(-1, 2, len(_WAYS))[sort_order]
    )
    return _Lexicon(
        terms[sort_order],
        np.moveaxis(doc_freqs, 0, -1),
        np.array([num_clean, num_toxic]),
    )


def _collect_training_data(
    examples: DataFrame, lexicon: _Lexicon, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    num_features = _extract_features([], lexicon).shape[1]

    def featurise_class(label: int) -> DataFrame:
        def compute_vectors(texts: list[bytes]) -> pa.Array:
            return to_list_array(
                _extract_features(texts, lexicon, label).ravel(),
                num_features * np.arange(len(texts) + 1),
            )

        features = make_text_udf(compute_vectors, "array<float>")("text").alias(
            "features"
        )
        return examples.filter(F.col("label") == label).select(
            "family", "label", features
        )

    table = (
        featurise_class(0)
        .union(featurise_class(1))
        .orderBy(F.xxhash64("family"), "label")
        .limit(limit)
        .toArrow()
    )
    return (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, num_features),
        table["label"].to_numpy(),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted lexicons and trees. Scoring reads each full text once, in the scan stage, and needs no shuffle."""

    lexicon: _Lexicon
    trees: CalibratedTrees

    def probability(self, text: Column | str) -> Column:
        """Return the calibrated probability that a text is toxic. Null texts are scored as empty strings."""
        lexicon, trees = self.lexicon, self.trees
        return make_text_udf(
            lambda texts: pa.array(
                trees.probabilities(_extract_features(texts, lexicon))
            ),
            "double",
        )(text)

    def score(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add a ``score`` column and a ``toxic`` flag, which is true when the score is at least ``threshold``.

        Duplicate rows are preserved. Existing columns with these names are overwritten.
        """
        return documents.withColumn("score", self.probability("text")).withColumn(
            "toxic", F.col("score") >= threshold
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with the schema unchanged."""
        return documents.filter(self.probability("text") < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    num_trees: int = 40,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Scores depend only on the text. Null and conflicting labels are ignored, and texts are deduplicated. If only one
    class is present, every text gets that label as its score. With no examples, every score is zero.
    """
    with Workspace(documents.sparkSession) as workspace:
        examples = workspace.stage(
            _sample_training_examples(documents, labels, max_examples)
        )
        lexicon = _fit_lexicon(examples)
        return ToxicityModel(
            lexicon,
            CalibratedTrees.fit(
                *_collect_training_data(examples, lexicon, max_examples), num_trees
            ),
        )
