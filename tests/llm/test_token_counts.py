import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    documents,
    get_physical_plan,
    random_prose,
    with_extra_columns,
)
from tests.support import create_df, collect_rows
from tillbook.llm import queries
from tillbook.llm.token_counts import (
    ALLOCATION_RULES,
    count_field_tokens,
    count_tokens,
    load_tokenizer,
)

PARTS_SCHEMA = "parts array<string>"


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def other_library():
    """Load the same vocabulary into a Hugging Face tokenizer, which reports character offsets natively."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    return reference_tokenizer


def brute_force_token_counts(
    reference_tokenizer, parts: list[str], rule: str
) -> tuple[int, int, list[int]]:
    char_to_part = [i for i, part in enumerate(parts) for _ in part]
    offsets = reference_tokenizer.encode(
        "".join(parts), add_special_tokens=False
    ).offsets
    spans = [char_to_part[start:end] for start, end in offsets]
    assigned_parts = [
        {"first": span[0], "last": span[-1], "largest": max(span, key=span.count)}[rule]
        for span in spans
    ]
    return (
        len(spans),
        sum(span[0] != span[-1] for span in spans),
        [assigned_parts.count(i) for i in range(len(parts))],
    )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_counts_for_random_splits_match_reference_tokenizer(
    spark, tokenizer, other_library, rule
):
    rng, split_texts = random.Random(1), []
    for _ in range(80):
        text = f"International 東京🙂 <|endoftext|> it's\n\n  {random_prose(rng, 2)}"
        boundaries = [
            0,
            *sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 40))),
            len(text),
        ]
        split_texts.append(
            [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
        )
    counts_df = count_tokens(
        create_df(spark, zip(split_texts), PARTS_SCHEMA),
        tokenizer,
        F.col("parts"),
        rule,
    )
    expected = [
        brute_force_token_counts(other_library, parts, rule) for parts in split_texts
    ]
    assert (
        collect_rows(counts_df.select("n_tokens", "n_crossing", "sections.n_tokens"))
        == expected
    )


@pytest.mark.parametrize(
    ("rule", "three_way", "tie"),
    [
        ("first", [1, 0, 0, 0], [1, 0]),
        ("last", [0, 0, 0, 1], [0, 1]),
        ("largest", [0, 0, 1, 0], [1, 0]),
    ],
)
def test_token_spanning_parts_is_allocated_to_exactly_one(
    spark, tokenizer, rule, three_way, tie
):
    parts_df = create_df(
        spark, [(["H", None, "ell", "o"],), (["wo", "rd"],), (None,)], PARTS_SCHEMA
    )
    counts_df = count_tokens(parts_df, tokenizer, F.col("parts"), rule)
    assert collect_rows(counts_df.select("n_tokens", "sections.n_tokens")) == [
        (1, three_way),
        (1, tie),
        (0, []),
    ]


def test_counts_edge_case_and_long_texts_without_truncation(
    spark, tokenizer, other_library
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(random.Random(2), 16_000),
        " " * 1_200_000 + "x",
        "ab" * 600_000,
        "a.b" * 100_000,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    counts_df = count_tokens(
        with_extra_columns(create_df(spark, rows, TEXT_SCHEMA), "n_tokens", "sections"),
        tokenizer,
    )
    for (_, text), row in zip(rows, counts_df.collect(), strict=True):
        expected = len(other_library.encode(text or "", add_special_tokens=False))
        assert (
            row.n_tokens
            == sum(section.n_tokens for section in row.sections)
            == expected
        )
        assert "".join(
            text[section.start : section.end] for section in row.sections
        ) == (text or "")
    assert get_physical_plan(counts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(counts_df)


def test_counts_tokens_per_sentence_and_field(spark, tokenizer):
    counts_df = count_tokens(
        documents(spark, ["Hello there. How are you?\nFine."]), tokenizer
    )
    assert collect_rows(counts_df.drop("doc_id", "text")) == [
        ([(0, 13, 3), (13, 26, 5), (26, 31, 2)], 10, 1)
    ]

    records_df = create_df(
        spark, [("The cat", "sat down."), (None, "x")], "title string, body string"
    )
    counts_df = count_field_tokens(
        records_df, tokenizer, ["title", "body"], separator=" "
    )
    assert [row.field_tokens for row in counts_df.collect()] == [
        {"title": 2, "body": 3},
        {"title": 1, "body": 0},
    ]


def test_counts_sample_documents_and_handles_empty_input(spark, datasets, tokenizer):
    data_dir = str(datasets / "sf0.001")
    texts = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = {doc_id: len(tokenizer.encode_ordinary(text)) for doc_id, text in texts}
    assert (
        dict(
            collect_rows(
                queries.token_counts(spark, data_dir).select("doc_id", "n_tokens")
            )
        )
        == expected
    )
    assert count_tokens(documents(spark, []), tokenizer).collect() == []
