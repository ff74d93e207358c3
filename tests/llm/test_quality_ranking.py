import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    documents,
    random_prose,
    with_extra_columns,
)
from tests.support import create_df, collect_rows
from tillbook.llm import queries
from tillbook.llm.quality_ranking import (
    find_best_drop_fraction,
    apply_quantile_cutoff,
    fit_bradley_terry,
    fit_quality_ranker,
    preferences_from_labels,
)

PAIRS = "winner_id long, loser_id long"
LABELS = "doc_id long, quality int"
STRENGTHS = "doc_id long, strength double"


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs), penalty=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_ranker_trained_on_adjacent_noise_levels_orders_unseen_texts(spark):
    rng = random.Random(1)

    def generate_noisy_text(noise_level):
        """Generate synthetic prose with more junk symbols at higher noise levels."""
        return " ".join(
            word + "##" * (rng.random() < noise_level / 3)
            for word in random_prose(rng, 20).split(" ")
        )

    pairs = [(doc_id, doc_id + 1) for doc_id in range(200) if doc_id % 4 < 3] + [
        (0, 1),
        (5, 5),
        (None, 1),
        (0, 999),
    ]
    train_df = with_extra_columns(
        documents(spark, (generate_noisy_text(doc_id % 4) for doc_id in range(200))),
        "features",
        "strength",
    )
    ranker = fit_quality_ranker(train_df, create_df(spark, pairs, PAIRS))
    ranked_df = ranker.strengths(
        documents(spark, map(generate_noisy_text, (2, 0, 3, 1)))
    ).orderBy("strength", ascending=False)
    assert [row.doc_id for row in ranked_df.collect()] == [1, 3, 0, 2]

    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_prose(rng, 20_000)]),
        (None, "one"),
        (3, "one"),
    ]
    scored_rows = apply_quantile_cutoff(
        ranker.strengths(
            with_extra_columns(create_df(spark, edge_case_rows, TEXT_SCHEMA), "score")
        ),
        0.5,
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(edge_case_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[0] == scores[1] and scores[3] == scores[None]


def test_preference_pairs_scale_linearly_and_cover_all_valid_labels(spark):
    labels = [
        *((doc_id, int(doc_id >= 3)) for doc_id in range(13)),
        (0, 0),
        (20, 0),
        (20, 1),
        (21, None),
        (None, 1),
    ]
    pairs = collect_rows(
        preferences_from_labels(create_df(spark, labels, LABELS), opponents=2)
    )
    winners, losers = map(set, zip(*pairs))
    assert (len(pairs), winners, losers) == (20, set(range(3, 13)), {0, 1, 2})


@pytest.mark.parametrize(
    ("share", "dropped"), [(0, 0), (0.2, 1), (0.4, 1), (0.6, 3), (1, 5)]
)
def test_quantile_cutoff_drops_fraction_without_splitting_ties(spark, share, dropped):
    results = apply_quantile_cutoff(
        create_df(spark, enumerate([-100.0, 1.0, 1.0, 1.0 + 2**-10, 100.0]), STRENGTHS),
        share,
    ).collect()
    assert (
        [row.kept for row in results]
        == [row.score >= 0.7 for row in results]
        == [False] * dropped + [True] * (5 - dropped)
    )


def test_best_cutoff_is_midway_between_labelled_classes(spark):
    strengths_df = create_df(spark, enumerate([0.0, 1.0, 2.0, 8.0, 9.0]), STRENGTHS)
    assert (
        find_best_drop_fraction(
            strengths_df, create_df(spark, [(0, 0), (4, 1)], LABELS)
        )
        == 0.6
    )


@pytest.mark.parametrize("texts", [[], ["one text", None]])
def test_keeps_all_documents_without_preference_pairs(spark, texts):
    labels_df = create_df(spark, [(0, 1)], LABELS)
    ranker = fit_quality_ranker(
        documents(spark, texts), preferences_from_labels(labels_df)
    )
    strengths_df = ranker.strengths(documents(spark, texts))
    assert collect_rows(
        apply_quantile_cutoff(
            strengths_df, find_best_drop_fraction(strengths_df, labels_df)
        ).select("kept")
    ) == [(True,)] * len(texts)


def test_high_per_class_recall_on_held_out_sample_documents(spark, datasets):
    sf_dir = str(datasets / "sf0.1")
    labels_df = queries.read_table(spark, sf_dir, "labels")
    result_pdf = (
        queries.quality_classifier(spark, sf_dir).join(labels_df, "doc_id").toPandas()
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.predicted == (result_pdf.score >= 0.7)).all()
    held_out_pdf = result_pdf[result_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.97
