import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import random_prose, with_extra_columns
from tests.support import create_df
from tillbook.llm.archives import load_warc_records
from tillbook.llm.cli import main

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
COPY, JUNK, LEAK, LICENSED = 6, 7, 8, 9
ALL_DOC_IDS = set(range(10))


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("inputs")
    rng = random.Random(1)
    texts, question = [random_prose(rng, 9) for _ in range(6)], random_prose(rng, 3)
    texts += [
        texts[0],
        "## ##",
        f"{random_prose(rng, 5)} {question}",
        f"{random_prose(rng, 5)}\nUnder the MIT License.",
    ]
    rows = [
        (doc_id, text, "web" if doc_id else "books")
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": with_extra_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA), "kept"
        ),
        "benchmark": create_df(spark, [(1, question)], "item_id long, text string"),
        "labels": create_df(
            spark,
            [(doc_id, int(doc_id != JUNK), 0) for doc_id in ALL_DOC_IDS],
            "doc_id long, quality int, toxic int",
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(input_dir / name))
    return input_dir


@pytest.fixture
def run(spark, inputs, tmp_path):
    """Return a function that runs a CLI command (on the documents by default) and returns its output rows in order."""

    def run_command(
        command: str, *options, source: Path = inputs / "documents"
    ) -> list[dict]:
        main([command, *map(str, (source, tmp_path / command, *options))], spark)
        return pq.read_table(tmp_path / command).to_pylist()

    return run_command


@pytest.mark.parametrize(
    ("command", "table", "dropped"),
    [
        ("near-duplicates", None, {COPY}),
        ("repeated-passages", None, {COPY}),
        ("quality-rules", None, {JUNK}),
        ("decontaminate", "benchmark", {LEAK}),
        ("toxicity", "labels", set()),
    ],
)
def test_filter_writes_retained_documents_unchanged(
    run, inputs, command, table, dropped
):
    actual = run(
        command, "--filter", *([f"--{table}", inputs / table] if table else [])
    )
    expected = [
        row
        for row in pq.read_table(inputs / "documents").to_pylist()
        if row["doc_id"] not in dropped
    ]
    assert sorted(actual, key=lambda row: row["doc_id"]) == expected


def test_reports_include_every_document(run, inputs):
    licence_by_id = {row["doc_id"]: row["licence"] for row in run("licences")}
    assert licence_by_id == dict.fromkeys(ALL_DOC_IDS, "unknown") | {LICENSED: "MIT"}
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in run("rank-quality", "--labels", inputs / "labels")
    }
    assert kept_by_id == dict.fromkeys(ALL_DOC_IDS, True) | {JUNK: False}


def test_mix_respects_budget_with_precomputed_token_counts(run, tmp_path):
    token_counts = {row["doc_id"]: row["n_tokens"] for row in run("count-tokens")}
    sampled_rows = run(
        "mix",
        "--tokens-column",
        "n_tokens",
        "--budget",
        2000,
        source=tmp_path / "count-tokens",
    )
    assert (
        2000 - 2 * max(token_counts.values())
        < sum(token_counts[row["doc_id"]] for row in sampled_rows)
        <= 2000
    )
    assert sampled_rows == sorted(sampled_rows, key=lambda row: row["position"])


def test_arc_to_warc_writes_archives_and_log(spark, run, tmp_path):
    # Synthetic single-page archive.
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "one.arc").write_bytes(
        b"http://example.com/ 192.0.2.1 20050101000000 text/plain 2\nhi\n"
    )
    (log_entry,) = run(
        "arc-to-warc", "--archives", tmp_path / "new", source=tmp_path / "old"
    )
    (record,) = load_warc_records(spark, str(tmp_path / "new")).collect()
    assert (record.record_id, record.payload) == (log_entry["record_id"], b"hi")


def test_fails_fast_if_output_exists(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["near-duplicates", str(tmp_path / "missing"), str(tmp_path)], spark)
    assert "exists already" in capsys.readouterr().err
