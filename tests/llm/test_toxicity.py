"""Tests for the toxicity classifier. The insults and abusive sentences are synthetic test data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    documents,
    get_physical_plan,
    random_prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillbook.llm import queries
from tillbook.llm.boosting import CalibratedTrees, fit_isotonic
from tillbook.llm.toxicity import fit_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
SLURS = ["idiot", "moron", "grubnik", "grubnitz", "snarlox"]


def make_targeted_insult(rng: random.Random, slur: str) -> str:
    return f"{random_prose(rng, 2)} You are such a {slur}. {random_prose(rng, 2)}"


def make_neutral_mention(rng: random.Random, slur: str) -> str:
    return f"You are such a dear. {random_prose(rng, 3)} The word {slur}. {random_prose(rng, 1)}"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on targeted insults (toxic) and neutral mentions (non-toxic), which a word list cannot separate."""
    rng = random.Random(1)
    examples = [(make_targeted_insult(rng, rng.choice(SLURS)), 1) for _ in range(200)]
    examples += [(make_neutral_mention(rng, rng.choice(SLURS)), 0) for _ in range(25)]
    examples += [
        (f"{random_prose(rng, rng.randint(0, 9))} You are such a dear.", 0)
        for _ in range(900)
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    labels += [labels[0], (1, 0), (2, None), (None, 1), (10**6, 1)]
    return fit_toxicity(
        documents(spark, (text for text, _ in examples)),
        create_df(spark, labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts_by_learned_terms_and_proximity_despite_obfuscation(
    spark, model
):
    rng = random.Random(2)
    toxic_texts = [
        make_targeted_insult(rng, slur)
        for slur in ("snarlox", "IDIOT", "m0r0n", "$narl0x", "grubniest")
    ]
    clean_texts = [
        *(make_neutral_mention(rng, slur) for slur in SLURS),
        random_prose(rng, 5),
    ]
    predictions_df = model.score(documents(spark, toxic_texts + clean_texts)).select(
        "toxic"
    )
    assert collect_rows(predictions_df) == [(True,)] * len(toxic_texts) + [
        (False,)
    ] * len(clean_texts)


def test_edge_case_scores_are_independent_of_adjacent_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "you", "idiot", random_prose(random.Random(3), 20_000)]
    rows = [*enumerate(texts), *((None, text) for text in reversed(texts))]
    scores = [
        row.score
        for row in model.score(
            create_df(spark, rows, TEXT_SCHEMA).coalesce(1)
        ).collect()
    ]
    assert scores == scores[::-1] and scores[0] == scores[1] < 0.7
    assert all(0 <= score <= 1 for score in scores)


def test_filter_preserves_colliding_columns_and_scores_once_without_shuffle(
    spark, model
):
    rng = random.Random(4)
    input_df = with_extra_columns(
        documents(
            spark, [make_targeted_insult(rng, "moron"), random_prose(rng, 3), None]
        ),
        "score",
        "toxic",
    )
    clean_df = model.drop_toxic(input_df)
    assert_same_rows(clean_df, input_df.where("doc_id > 0"))
    toxic_df = model.score(input_df).where("toxic")
    assert [row.doc_id for row in toxic_df.collect()] == [0]
    assert get_physical_plan(toxic_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(toxic_df)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = with_extra_columns(
        documents(spark, ["you idiot", None, "hello"]), "label", "family"
    )
    assert (
        collect_rows(
            fit_toxicity(docs_df, create_df(spark, labels, LABEL_SCHEMA))
            .score(docs_df)
            .select("score")
        )
        == [(score,)] * 3
    )


def test_holdout_predictions_are_accurate_and_calibrated(spark, datasets):
    data_dir = str(datasets / "sf0.1")
    result_pdf = (
        queries.toxicity(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    holdout_pdf = result_pdf[result_pdf.held_out]
    # Some sample texts labelled toxic contain no insult, which limits recall.
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.9
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() < 0.005
    assert ((holdout_pdf.score - holdout_pdf.toxic) ** 2).mean() < 0.01


def test_holdout_labels_do_not_leak_into_scores(spark, datasets, tmp_path):
    data_dir = str(datasets / "sf0.001")
    baseline_df = queries.toxicity(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels").join(
        baseline_df, "doc_id"
    )
    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("toxic"))
        .otherwise(F.col("toxic"))
        .alias("toxic")
    )
    labels_df.select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(queries.toxicity(spark, str(tmp_path)), baseline_df)


def test_isotonic_regression_pools_adjacent_violators():
    curve = fit_isotonic(np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 1, 0, 1]))
    assert np.interp([0, 1, 1.5, 2, 4, 5, 9], *curve).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        1,
        1,
    ]


def test_calibrated_trees_learn_feature_interaction_and_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 2))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.85, 0.1)
    model = CalibratedTrees.fit(
        features[:5000], (rng.random(5000) < true_probs[:5000]).astype(int), trees=20
    )
    assert (
        np.abs(model.probabilities(features[5000:]) - true_probs[5000:]).mean() < 0.04
    )
