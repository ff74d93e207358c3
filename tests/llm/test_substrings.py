import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    random_words,
    documents,
    get_physical_plan,
    split,
    with_extra_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df
from tillbook import sql
from tillbook.llm import queries
from tillbook.llm.substrings import (
    DIFFERENCE_COVERS,
    drop_repeated_passages,
    remove_repeated_passages,
)


def brute_force_substring_dedup(rows: list[tuple], window: int = 20) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        words, removed_positions = split(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return results


def collect_results(df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, split(row.text))
        for row in df.collect()
    ]


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_window_length_duplicates_at_any_offset_and_keeps_shorter_ones(spark):
    rng, texts, expected = random.Random(1), [], []
    for first_offset in range(13):
        for second_offset in range(13):
            for length in (19, 20):
                passage = random_words(rng, length)
                texts += [
                    [f"a{len(texts)}"] * first_offset + passage,
                    [f"b{len(texts)}"] * second_offset + passage,
                ]
                expected += [0, 20 if length == 20 else 0]
    result_df = remove_repeated_passages(documents(spark, map(" ".join, texts)))
    assert [row.n_removed for row in result_df.orderBy("doc_id").collect()] == expected


@pytest.mark.parametrize("window", [1, 4, 12, 20, 50])
def test_random_overlapping_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    sources = [
        random_words(rng, 400),
        rng.choices("ab", k=400),
        ["ha", "ho", "ha"] * 100,
        random_words(rng, 100_000),
    ]

    def sample_passage():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 70)]

    texts = [
        " ".join(word for _ in range(rng.randint(0, 6)) for word in sample_passage())
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(sources[-1])]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        *rows[:5],
        (rows[9][0], rows[10][1]),
        (None, rows[11][1]),
        (None, " ".join(random_words(rng, 60))),
    ]
    result_df = remove_repeated_passages(
        create_df(spark, rows, TEXT_SCHEMA), window, shard_bytes=20_000
    )
    assert_same_rows(
        collect_results(result_df), brute_force_substring_dedup(rows, window)
    )


def test_sample_documents_match_sql(spark, datasets):
    data_dir = datasets / "sf0.01"
    assert_matches_sql(
        queries.substring_dedup(spark, str(data_dir)),
        sql.statement("substring_dedup"),
        data_dir,
    )


def test_preserves_whitespace_in_remaining_text_and_shuffles_texts_once(spark):
    texts = [
        " x y z \n",
        "Title:  x y z\nnext\tline\n",
        "x y z then",
        "then x\ny z ",
        "x y z",
        None,
        "  ",
    ]
    input_df = with_extra_columns(
        documents(spark, texts), "shard", "n_words", "carried_2"
    )
    result_df = remove_repeated_passages(input_df, window=3)
    result_rows = sorted(result_df.collect())
    assert [row.text for row in result_rows] == [
        " x y z \n",
        "Title:\nnext\tline\n",
        "then",
        "then",
        "",
        None,
        "  ",
    ]
    assert tuple(result_rows[1])[2:] == (
        "a.b `c`",
        "shard",
        "carried_2",
        6,
        3,
        [(1, 4)],
    )
    assert get_physical_plan(result_df).count("ReusedExchange") == 2


def test_filter_drops_fully_duplicated_documents_and_updates_lengths(spark):
    rows = [
        (1, "x y z", 99),
        (2, "x y z", 5),
        (3, "é x y z", 7),
        (4, "", 0),
        (5, None, None),
    ]
    input_df = with_extra_columns(
        create_df(spark, rows, f"{TEXT_SCHEMA}, n_chars int"), "n_removed"
    )
    deduplicated_df = drop_repeated_passages(
        input_df, window=3, length_column="n_chars"
    )
    assert deduplicated_df.dtypes == input_df.dtypes
    extra_values = ("a.b `c`", "n_removed")
    assert_same_rows(
        deduplicated_df,
        [(*row, *extra_values) for row in (rows[0], (3, "é", 1), *rows[3:])],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
