import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    ascii_lower,
    random_words,
    documents,
    apply_random_edits,
    split,
    with_extra_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows
from tillbook import sql
from tillbook.llm import queries, signature_tree
from tillbook.llm.jaccard_join import drop_near_duplicates, jaccard_join


def brute_force_jaccard_join(
    rows: list[tuple], ngram_size: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    tokenized_docs = [split(ascii_lower(text)) for _, text in rows]
    shingles = [
        {
            tuple(words[start : start + ngram_size])
            for start in range(max(len(words) - ngram_size, 0) + 1)
            if words
        }
        for words in tokenized_docs
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap)
            >= threshold
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for i in components[b]:
                    components[i] = components[a]
    doc_ids = [doc_id for doc_id, _ in rows]
    component_ids = [
        min((doc_ids[i] for i in component if doc_ids[i] is not None), default=None)
        for component in components
    ]
    return list(zip(doc_ids, map(len, shingles), component_ids, link_counts))


def generate_near_duplicate_groups(rng: random.Random) -> list[str]:
    """Generate clusters near the threshold, a chain of edits, growing prefixes and texts sharing only a long footer."""
    texts = []
    for length, num_copies in ((60, 90), (150, 60), (12, 6), (400, 3)):
        base_words = random_words(rng, length)
        texts += [
            apply_random_edits(
                rng, base_words, rng.randint(0, 3), rng.choice([None, ["x", "Y"]])
            )
            for _ in range(num_copies)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    full_text = random_words(rng, 200)
    footer = random_words(rng, 80)
    texts += [full_text[:length] for length in range(20, 200, 7)]
    texts += [random_words(rng, rng.randint(0, 30)) + footer for _ in range(40)]
    rng.shuffle(texts)
    return [rng.choice(" \n").join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "threshold", "tile_members"),
    [(5, "0.8", 1024), (5, "0.8", 3), (2, "0.5", 16)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, tile_members
):
    rows = list(
        enumerate(
            [
                *generate_near_duplicate_groups(random.Random(width)),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    result_df = jaccard_join(
        create_df(spark, rows, TEXT_SCHEMA), width, float(threshold), 4096, tile_members
    )
    assert_same_rows(
        result_df, brute_force_jaccard_join(rows, width, Fraction(threshold))
    )


def test_sample_dataset_matches_sql(spark, datasets):
    sf_dir = datasets / "sf0.01"
    assert_matches_sql(
        queries.ngram_jaccard_join(spark, str(sf_dir)),
        sql.statement("ngram_jaccard_join"),
        sf_dir,
    )


def test_threshold_ties_case_folding_short_texts_and_edge_case_ids(spark):
    long_text = random_words(random.Random(1), 60_000)
    rows = [
        (1, "a b c d e f g h"),
        (2, "A B C D E F G H I"),
        (3, "a b c d e f g x"),
        (4, "two words"),
        (4, "two words"),
        (None, "Two\twords"),
        (5, "É"),
        (6, "é"),
        (7, None),
        (None, ""),
        (-8, " ".join(long_text)),
        (2**40, " ".join(long_text[3000:])),
    ]
    expected = [
        (1, 4, 1, 1),
        (2, 5, 1, 1),
        (3, 4, 3, 0),
        (4, 1, 4, 2),
        (4, 1, 4, 2),
        (None, 1, 4, 2),
        (5, 1, 5, 0),
    ]
    assert brute_force_jaccard_join(rows)[:7] == expected
    docs = with_extra_columns(
        create_df(spark, rows, TEXT_SCHEMA), "shard", "node", "size", "component_id"
    )
    assert_same_rows(jaccard_join(docs), brute_force_jaccard_join(rows))


def test_large_dense_cluster_skips_most_tile_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    base_words = random_words(rng, 300)
    original_compare = signature_tree._compare
    tile_pair_counts = []

    def compare_spy(tiles, threshold):
        tile_pair_counts.append(tiles.count() if len(tiles.columns) == 2 else 0)
        return original_compare(tiles, threshold)

    monkeypatch.setattr(signature_tree, "_compare", compare_spy)
    result_df = jaccard_join(
        documents(
            spark,
            (" ".join(apply_random_edits(rng, base_words, 2)) for _ in range(1500)),
        ),
        tile_members=64,
    )
    assert collect_rows(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 1499, 1500)
    ]
    assert sum(tile_pair_counts) < 100


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_deduplication_keeps_one_document_per_component_with_all_columns(spark):
    rows = [
        (3, "a b c"),
        (2, "A b c"),
        (4, "d"),
        (4, "d"),
        (4, "e"),
        (5, None),
        (6, None),
        (None, "f"),
    ]
    docs = with_extra_columns(
        create_df(spark, rows, TEXT_SCHEMA), "component_id", "row", "place"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, docs.filter("doc_id IS DISTINCT FROM 3").distinct()
    )
