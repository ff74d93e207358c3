"""Heuristic quality rules applied as a short-circuit cascade, using only built-in Spark functions.

Evaluation stops at the first rule that rejects a document, so rule order affects cost but never which rows are kept.
One small job profiles each rule's run time and rejections on a sample. Rules are then ordered greedily by rejections
per unit cost, among the documents that pass the earlier rules (Babu et al., 2004). The cascade is a single expression
in the scan stage. Thresholds loosely follow Rae et al. (2021), without the English-specific rules.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.expressions import let, words

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 5


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by windows whose 64-bit hash occurs more than once. Sorting keeps this O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_windows, i - 1)["window"]
            next_hash = F.get(sorted_windows, i + 1)["window"]
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(_REPEAT_WINDOW), F.get(starts, i + 1) - start
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(
            let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )


@dataclass(frozen=True, eq=False)
class Text:
    """The input to a rule: the ``content``, its ``words``, and metrics such as ``text["n_words"]``.

    Unless precomputed in ``known``, a metric is evaluated lazily, when the cascade reaches a rule that uses it.
    """

    content: Column
    words: Column
    known: Column | None = None

    def __getitem__(self, metric: str) -> Column:
        return (
            getattr(self, f"_{metric}")().cast("long")
            if self.known is None
            else self.known[metric]
        )

    def count(self, pattern: str) -> Column:
        return F.regexp_count(self.content, F.lit(pattern)).cast("long")

    def lines(self) -> Column:
        """Return the non-blank lines."""
        return F.filter(F.split(self.content, "\n"), lambda line: line.rlike(r"\S"))

    def _n_words(self) -> Column:
        return F.size(self.words)

    def _word_chars(self) -> Column:
        return F.length(F.array_join(self.words, ""))

    def _n_symbols(self) -> Column:
        return self.count("[#*$%&|<>]")

    def _n_dup_lines(self) -> Column:
        return let(
            self.lines(), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        )

    def _n_repeat_words(self) -> Column:
        num_windows = F.greatest(F.size(self.words) - _REPEAT_WINDOW + 1, F.lit(0))
        shifted = (
            F.slice(self.words, offset + 1, num_windows)
            for offset in range(_REPEAT_WINDOW)
        )
        return let(
            F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window)),
            _count_words_in_repeated_ngrams,
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate. A document is rejected if ``rejects`` is true, and passes if it is false or null."""

    name: str
    rejects: Callable[[Text], Column]


def _line_match_ratio_exceeds(
    pattern: str, max_ratio: float
) -> Callable[[Text], Column]:
    def exceeds_ratio(lines: Column) -> Column:
        matching = F.filter(lines, lambda line: line.rlike(pattern))
        return (F.size(lines) >= 5) & (F.size(matching) > max_ratio * F.size(lines))

    return lambda text: let(text.lines(), exceeds_ratio)


def _has_mostly_duplicate_lines(text: Text) -> Column:
    return let(
        text["n_dup_lines"],
        lambda num_duplicates: (num_duplicates > 0)
        & (2 * num_duplicates > F.size(text.lines())),
    )


def too_short(measures: Text | DataFrame) -> Column:
    return measures["n_words"] < 10


def too_repetitive(measures: Text | DataFrame) -> Column:
    return 100 * measures["n_repeat_words"] > 20 * measures["n_words"]


DEFAULT_RULES = (
    QualityRule("too_short", too_short),
    QualityRule("repeated_phrases", too_repetitive),
    QualityRule("repeated_lines", _has_mostly_duplicate_lines),
    QualityRule("symbols", lambda text: 4 * text["n_symbols"] > text["n_words"]),
    QualityRule(
        "word_length",
        lambda text: ~F.try_divide(text["word_chars"], text["n_words"]).between(2, 20),
    ),
    QualityRule(
        "capitals", lambda text: 2 * text.count(r"\p{Lu}{2,}") > text["n_words"]
    ),
    QualityRule(
        "few_letters",
        lambda text: 10 * text.count(r"(?<!\S)[^\p{L}\s]++(?!\S)")
        > 4 * text["n_words"],
    ),
    QualityRule("bullet_lines", _line_match_ratio_exceeds(r"^\s*+[-*•‣◦]", 0.9)),
    QualityRule("ellipsis_lines", _line_match_ratio_exceeds(r"(\.\.\.|…)\s*+$", 0.3)),
    QualityRule(
        "placeholder_text", lambda text: text.content.contains("orem ipsum dolor")
    ),
    QualityRule(
        "broken_encoding",
        lambda text: text.content.contains("�")
        & (20 * text.count("�") > text["n_words"]),
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its mean cost per document and its rejection rate on the documents that reach it."""

    rule: QualityRule
    nanoseconds: float
    rejection: float


def _build_text_expression(
    build_expr: Callable[[Text], Column], with_measures: bool
) -> Column:
    content = F.coalesce("text", F.lit(""))

    def build_from_words(word_array: Column) -> Column:
        text = Text(content, word_array)
        if not with_measures:
            return build_expr(text)
        metrics = F.struct(*(text[name].alias(name) for name in METRIC_COLUMNS))
        return let(
            metrics,
            lambda precomputed: build_expr(Text(content, word_array, precomputed)),
        )

    return let(words(content), build_from_words)


def _profile_rules(
    documents: DataFrame, rules: Sequence[QualityRule], with_measures: bool
) -> list:
    """Return the document count and each rule's total run time for every observed combination of rule results."""

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def evaluate_with_timestamps(text: Text) -> Column:
        results = (
            F.coalesce(rule.rejects(text), F.lit(False)).cast("long") for rule in rules
        )
        return F.array(
            nano_time(),
            *chain.from_iterable((result, nano_time()) for result in results),
        )

    log = F.col("log")
    result_indices = range(1, 2 * len(rules), 2)
    timed = documents.select(
        _build_text_expression(evaluate_with_timestamps, with_measures).alias("log")
    )
    durations = F.array(*(F.sum(log[i + 1] - log[i - 1]) for i in result_indices))
    grouped = timed.groupBy(
        F.array(*(log[i] for i in result_indices)).alias("verdicts")
    )
    return grouped.agg(
        F.count("*").alias("documents"), durations.alias("times")
    ).collect()


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
    with_measures: bool = False,
) -> list[CascadeStep]:
    """Order ``rules`` by profiling about ``sample_rows`` documents. Rules with no rejections go last, cheapest first."""
    sample = documents.select("text").sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    outcomes = _profile_rules(sample, rules, with_measures)
    sample_size = max(sum(outcome.documents for outcome in outcomes), 1)
    costs = {
        i: max(sum(outcome.times[i] for outcome in outcomes) / sample_size, 1.0)
        for i in range(len(rules))
    }
    steps = []
    while costs:
        rejection_counts = {
            i: sum(outcome.documents * outcome.verdicts[i] for outcome in outcomes)
            for i in costs
        }
        best_index = max(
            costs, key=lambda i: (rejection_counts[i] / costs[i], -costs[i])
        )
        num_remaining = max(sum(outcome.documents for outcome in outcomes), 1)
        steps.append(
            CascadeStep(
                rules[best_index],
                costs.pop(best_index),
                rejection_counts[best_index] / num_remaining,
            )
        )
        outcomes = [outcome for outcome in outcomes if not outcome.verdicts[best_index]]
    return steps


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
    with_measures: bool = False,
) -> DataFrame:
    """Return all rows, including duplicates, with a ``kept`` flag and the rejecting rule's name in ``rejected_by``.

    ``kept`` is deterministic. If several rules reject a document, the one reported depends on the profiled timings.
    A text exactly at a threshold passes. Null or empty text has no words and is rejected as too short.

    ``with_measures`` precomputes and returns these metrics for every document: ``n_words`` (whitespace-separated),
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in 5-grams that occur more than once). Output columns overwrite any of the same name.
    """
    steps = plan_cascade(documents, rules, sample_rows, with_measures)
    metric_cols = METRIC_COLUMNS if with_measures else ()

    def evaluate_rules(text: Text) -> Column:
        rejections = (F.when(step.rule.rejects(text), step.rule.name) for step in steps)
        first_rejection = F.coalesce(*rejections, F.lit(None).cast("string"))
        return F.array(
            F.struct(
                *(text[name].alias(name) for name in metric_cols),
                first_rejection.alias("rejected_by"),
            )
        )

    # Unpack with a generator so the cascade is evaluated once, however many of its columns are selected or filtered on.
    evaluated = documents.drop(*metric_cols, "rejected_by", "kept").select(
        "*", F.inline_outer(_build_text_expression(evaluate_rules, with_measures))
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def drop_rejected(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns unchanged."""
    evaluated = apply_quality_rules(
        documents.select("text", F.struct("*").alias("row")), rules, sample_rows
    )
    return evaluated.filter("kept").select("row.*")
