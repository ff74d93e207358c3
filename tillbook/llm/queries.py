"""Predefined queries that run the corpus operators on a dataset directory with their default settings.

The directory contains ``documents.parquet`` and, for some queries, ``labels.parquet`` and ``benchmark.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import quality_ranking, quality_rules
from tillbook.llm.decontamination import find_benchmark_passages
from tillbook.llm.expressions import sha256_concat, words
from tillbook.llm.jaccard_join import jaccard_join
from tillbook.llm.licences import fit_licence_classifier
from tillbook.llm.mixing import mix_sources
from tillbook.llm.samples import in_fold
from tillbook.llm.substrings import remove_repeated_passages
from tillbook.llm.token_counts import count_tokens, load_tokenizer
from tillbook.llm.toxicity import fit_toxicity
from tillbook.sources.dataset import table_path

_SMALL_INPUT_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``text``, repartitioning if the table is too small to provide one input split per core."""
    documents = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = int(
        str(documents._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    texts = documents.select("doc_id", "text")
    return (
        texts.repartition(num_cores)
        if size_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else texts
    )


def _predictions(scored: DataFrame, held_out: Column, prediction_col: str) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col(prediction_col).cast("int").alias("predicted"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 80% Jaccard similarity on five-word shingles."""
    return jaccard_join(_read_texts(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate twenty-word passages and return each document's removed word count and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha256_concat(words("text"), " ").alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A third of the labels are held out for evaluation."""
    documents = _read_texts(spark, data_dir)
    held_out = in_fold(1, folds=3)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(model.score(documents), held_out, "toxic")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 10-grams shared with benchmark items, and a hash of those item ids."""
    matches = find_benchmark_passages(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_cols = F.size("item_ids").cast("long").alias("n_items"), sha256_concat(
        F.col("item_ids"), ","
    ).alias("items_sha256")
    return matches.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence and the paragraphs that contain a licence notice."""
    documents = _read_texts(spark, data_dir)
    scanned = fit_licence_classifier(documents).scan(documents)
    return scanned.select("doc_id", "n_paragraphs", "licence", "licences", "findings")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence with the default tokenizer."""
    counts = count_tokens(_read_texts(spark, data_dir), load_tokenizer())
    return counts.select("doc_id", "n_tokens", "n_crossing", "sections")


def quality_rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the length or repetition rule, and whether it passes all rules."""
    evaluated = quality_rules.apply_quality_rules(
        _read_texts(spark, data_dir), with_measures=True
    )
    base_failed = quality_rules.too_short(evaluated) | quality_rules.too_repetitive(
        evaluated
    )
    return evaluated.select(
        "doc_id",
        *quality_rules.METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        "kept"
    )


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training set the size of the corpus, with sources rebalanced to 95% of the maximum entropy."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. A quarter of the labels are held out for evaluation."""
    documents = _read_texts(spark, data_dir)
    held_out = in_fold(2, folds=4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    ranker = quality_ranking.fit_quality_ranker(
        documents, quality_ranking.preferences_from_labels(labels)
    )
    strengths = ranker.strengths(documents)
    ranked = quality_ranking.apply_quantile_cutoff(
        strengths, quality_ranking.find_best_drop_fraction(strengths, labels)
    )
    return _predictions(ranked, held_out, "kept")
