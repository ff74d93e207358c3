import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    ascii_lower,
    random_words,
    documents,
    get_physical_plan,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillbook.llm import queries
from tillbook.llm.decontamination import drop_contaminated, find_benchmark_passages
from tillbook.llm.words import TokenizedTexts
from tillbook.llm.wu_manber import WuManberMatcher, tokenize_words

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    doc_rows: list[tuple], benchmark_rows: list[tuple], window: int = 10
) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    patterns = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in benchmark_rows if tokenize(text)
    ):
        for start in range(max(len(words) - window, 0) + 1):
            patterns.setdefault(words[start : start + window], set()).add(item_id)
    results, ngram_sizes = [], set(map(len, patterns))
    for doc_id, text in doc_rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in patterns:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= patterns[words[start : start + size]]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
                bool(matched_positions),
            )
        )
    return results


@pytest.mark.parametrize("part_bytes", [2**20, 3000])
def test_injected_excerpts_match_brute_force_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    rng = random.Random(1)
    shared_prefix = random_words(rng, 12)
    passages = [random_words(rng, length) for length in (2, 3, 5, 9, 10, 11, 40, 300)]
    passages += [["solitary"], ["again"] * 12, rng.choices("ab", k=30)]
    passages += [shared_prefix + random_words(rng, 5) for _ in range(9)]
    benchmark_rows = [
        (item_id, " ".join(words)) for item_id, words in enumerate(passages)
    ]
    benchmark_rows += [
        benchmark_rows[6],
        (6, "another wording"),
        (None, "nobody owns this"),
        (50, None),
        (51, "?!"),
    ]

    def random_excerpt():
        words = rng.choice(passages)
        start = rng.choice([0, rng.randrange(len(words))])
        return (
            rng.choice([" ", ", ", "_\n"])
            .join(words[start : start + rng.randint(1, 25)])
            .title()
        )

    def random_filler():
        return " ".join(random_words(rng, rng.choice([0, 3, 150])))

    texts = [
        " ".join(f"{random_excerpt()} {random_filler()}" for _ in range(3))
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "Nobody owns this!", " ".join(rng.choices("ab", k=999))]
    texts.append(" ".join(random_words(rng, 50_000) + passages[4]))
    doc_rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result_df = find_benchmark_passages(
        create_df(spark, doc_rows, TEXT_SCHEMA),
        create_df(spark, benchmark_rows, BENCHMARK_SCHEMA),
        part_bytes=part_bytes,
    )
    assert_same_rows(
        result_df.drop("text", "hit_spans"),
        brute_force_contamination(doc_rows, benchmark_rows),
    )


def test_sample_dataset_matches_brute_force(spark, datasets):
    sf_dir = str(datasets / "sf0.01")
    doc_rows = collect_rows(
        queries.read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            *leading_fields,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *leading_fields, item_ids, is_contaminated in brute_force_contamination(
            doc_rows, collect_rows(queries.read_table(spark, sf_dir, "benchmark"))
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_decontamination(spark, sf_dir), expected)


def test_ignores_sketch_collisions_and_windows_spanning_documents():
    matcher = WuManberMatcher([b"internationally known"], window=10)
    spans, _ = matcher.search(
        tokenize_words([b"internationalXY known", b"internationally", b"known"])
    )
    assert spans.size == 0


def test_search_skips_most_words(monkeypatch):
    rng = random.Random(2)
    matcher = WuManberMatcher(
        [" ".join(random_words(rng, 40)).encode() for _ in range(200)], window=10
    )
    words = tokenize_words([" ".join(random_words(rng, 20_000)).encode()])
    original_sketches = TokenizedTexts.sketches
    visited = set()
    monkeypatch.setattr(
        TokenizedTexts,
        "sketches",
        lambda self, indices: visited.update(indices)
        or original_sketches(self, indices),
    )
    matcher.search(words)
    assert len(visited) < 0.45 * len(words)


def test_spans_column_name_collisions_and_single_pass_plan_without_shuffle(spark):
    benchmark_df = create_df(spark, [(10, "b c"), (9, "d e")], BENCHMARK_SCHEMA)
    docs = with_extra_columns(
        documents(spark, ["a b c d e f b c", "c b", None]),
        "row",
        "found",
        "spans",
        "n_hit",
    )
    first_row = find_benchmark_passages(docs, benchmark_df).first()
    assert tuple(first_row)[2:] == (
        "a.b `c`",
        "row",
        "found",
        "spans",
        8,
        6,
        [(1, 5), (6, 8)],
        ["10", "9"],
        True,
    )

    clean_df = drop_contaminated(docs, benchmark_df)
    assert_same_rows(clean_df, docs.filter("doc_id > 0"))
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)


def test_empty_documents_or_benchmark(spark):
    assert (
        find_benchmark_passages(
            documents(spark, []), create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_benchmark_passages(
        documents(spark, ["a b"]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_rows(result_df) == [(0, "a b", 2, 0, [], [], False)]
