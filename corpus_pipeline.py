"""Build a training mix from raw documents: remove toxic texts, near duplicates, repeated passages and benchmark
contamination, then rebalance the sources.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py DATASET OUTPUT

The dataset directory contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage takes the output of
the previous stage and preserves its schema, including any extra columns; only the last stage adds columns. Null and
empty texts pass through the filters unchanged and are excluded from the mix. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.mixing import mix_sources
from tillbook.llm.queries import read_table
from tillbook.llm.samples import in_fold
from tillbook.llm.substrings import drop_repeated_passages
from tillbook.llm.toxicity import fit_toxicity
from tillbook.session import session_builder
from tillbook.sources.scratch import Workspace, stage


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the dataset's labels, with a third of them held out."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~in_fold(1, folds=3))
    return fit_toxicity(
        read_table(spark, sf_dir, "documents"), train_labels
    ).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, drop documents that become empty, and update ``n_chars``."""
    return drop_repeated_passages(docs, length_column="n_chars")


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, using the total token count as the budget."""
    return mix_sources(docs)


PIPELINE_STAGES = [
    ("toxicity", without_toxic_documents),
    ("ngram_jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("temperature_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_transform) = PIPELINE_STAGES
    with Workspace(spark) as workspace:
        for _, transform in filter_stages:
            docs = workspace.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "dataset",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(
        session_builder("corpus-pipeline").getOrCreate(), arguments.dataset
    ).write.parquet(arguments.output)
