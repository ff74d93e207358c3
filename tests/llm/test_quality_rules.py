import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    random_words,
    documents,
    get_physical_plan,
    random_prose,
    split,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillbook.llm import queries
from tillbook.llm.quality_rules import (
    METRIC_COLUMNS,
    DEFAULT_RULES,
    QualityRule,
    apply_quality_rules,
    plan_cascade,
)


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é#", "\n", "\r", "<>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, " ".join(random_words(rng, 30_000) * 2)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result_df = apply_quality_rules(
        create_df(spark, rows, TEXT_SCHEMA), sample_rows=20, with_measures=True
    )
    assert_same_rows(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )


def test_sample_documents_match_brute_force_and_labels(spark, datasets):
    data_dir = str(datasets / "sf0.001")
    texts = dict(
        collect_rows(
            queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    quality_labels = dict(
        collect_rows(
            queries.read_table(spark, data_dir, "labels").select("doc_id", "quality")
        )
    )
    result_rows = collect_rows(queries.quality_rule_cascade(spark, data_dir))
    assert len(result_rows) == len(texts)
    for doc_id, *metrics, base_failed, is_kept in result_rows:
        assert tuple(metrics) == compute_expected_metrics(texts[doc_id])
        assert base_failed == (metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0])
        assert is_kept == (not base_failed and quality_labels.get(doc_id, is_kept))


def test_each_rule_rejects_its_violation_and_boundary_values_pass(spark):
    rng = random.Random(2)

    def make_lines(template):
        return "\n".join(
            template.format(" ".join(random_words(rng, 8))) for _ in range(6)
        )

    # Each text deliberately violates the rule it is keyed by.
    invalid_texts = {
        "too_short": " ".join(random_words(rng, 9)),
        "repeated_phrases": " ".join(random_words(rng, 5) * 2 + random_words(rng, 39)),
        "repeated_lines": " ".join(random_words(rng, 30)) + "\nmenu" * 4,
        "symbols": "## ".join(random_words(rng, 30)),
        "word_length": " ".join("".join(random_words(rng, 9)) for _ in range(30)),
        "capitals": random_prose(rng, 4).upper(),
        "few_letters": " ".join(map(str, range(1000, 1030))),
        "bullet_lines": make_lines("- {}"),
        "ellipsis_lines": make_lines("{}..."),
        "placeholder_text": f"Lorem ipsum dolor sit amet. {random_prose(rng, 3)}",
        "broken_encoding": "� ".join(random_words(rng, 30)),
    }
    boundary_texts = [
        " ".join(random_words(rng, 10)),
        " ".join(random_words(rng, 5) * 2 + random_words(rng, 40)),
    ]
    assert list(invalid_texts) == [rule.name for rule in DEFAULT_RULES]
    result_df = apply_quality_rules(
        documents(
            spark,
            [*invalid_texts.values(), *boundary_texts, random_prose(rng, 9), None],
        )
    )
    assert [row.rejected_by for row in result_df.collect()] == [
        *invalid_texts,
        None,
        None,
        None,
        "too_short",
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def expensive_predicate(text):
        return F.length(F.sha2(F.repeat(text.content, 5000), 512)) > 0

    rules = [
        QualityRule("never", lambda text: F.lit(None).cast("boolean")),
        QualityRule(
            "slow_but_wide",
            lambda text: expensive_predicate(text) & (text["n_words"] < 9),
        ),
        QualityRule(
            "slow_and_covered",
            lambda text: expensive_predicate(text) & (text["n_words"] < 5),
        ),
        QualityRule("cheap", lambda text: text["n_words"] < 5),
    ]
    steps = plan_cascade(
        documents(spark, ("word " * (i % 10) for i in range(2000))), rules
    )
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.5),
        ("slow_but_wide", 0.8),
        ("never", 0),
        ("slow_and_covered", 0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        DEFAULT_RULES[0],
        QualityRule("explodes", lambda text: F.raise_error(text.content).isNull()),
    ]
    result_df = apply_quality_rules(
        documents(spark, ["too short", None]), rules, sample_rows=0
    )
    assert collect_rows(result_df.select("kept")) == [(False,), (False,)]


def test_handles_column_collisions_and_empty_input_without_udf_or_shuffle(spark):
    input_df = with_extra_columns(documents(spark, ["a b"]), "kept", "n_words", "log")
    rejected_df = apply_quality_rules(input_df).filter("NOT kept")
    assert collect_rows(rejected_df) == [
        (0, "a b", "a.b `c`", "n_words", "log", "too_short", False)
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(rejected_df))
    assert apply_quality_rules(documents(spark, [])).collect() == []
