"""The corpus operators on the command line. Each reads Parquet documents and writes its result to a new folder."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import quality_ranking, token_counts
from tillbook.llm.archives import convert_arc_to_warc
from tillbook.llm.decontamination import drop_contaminated, find_benchmark_passages
from tillbook.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tillbook.llm.licences import fit_licence_classifier
from tillbook.llm.mixing import mix_sources
from tillbook.llm.quality_rules import apply_quality_rules, drop_rejected
from tillbook.llm.substrings import drop_repeated_passages, remove_repeated_passages
from tillbook.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from tillbook.session import session_builder
from tillbook.sources.folders import Folder


def near_duplicates(spark: SparkSession, given: Namespace) -> DataFrame:
    """Group exact and near copies; as a filter, keep the first of each group."""
    operator = drop_near_duplicates if given.filter else jaccard_join
    return operator(
        spark.read.parquet(given.source), given.shingle_words, given.threshold
    )


def repeated_passages(spark: SparkSession, given: Namespace) -> DataFrame:
    """Cut out every passage that occurs earlier; as a filter, also drop the documents that this empties."""
    documents = spark.read.parquet(given.source)
    if given.filter:
        return drop_repeated_passages(documents, given.window, length_column="n_chars")
    return remove_repeated_passages(documents, given.window)


def decontaminate(spark: SparkSession, given: Namespace) -> DataFrame:
    """Find passages of a benchmark; as a filter, keep the documents without any."""
    operator = drop_contaminated if given.filter else find_benchmark_passages
    return operator(
        spark.read.parquet(given.source),
        spark.read.parquet(given.benchmark),
        given.window,
    )


def toxicity(spark: SparkSession, given: Namespace) -> DataFrame:
    """Score documents by a model of labelled ones; as a filter, keep those below the threshold."""
    model = fit_toxicity(
        spark.read.parquet(given.examples or given.source),
        spark.read.parquet(given.labels),
    )
    return (model.drop_toxic if given.filter else model.score)(
        spark.read.parquet(given.source), given.threshold
    )


def quality_rules(spark: SparkSession, given: Namespace) -> DataFrame:
    """Name the rule that rejects each piece of junk; as a filter, keep what no rule rejects."""
    return (drop_rejected if given.filter else apply_quality_rules)(
        spark.read.parquet(given.source)
    )


def rank_quality(spark: SparkSession, given: Namespace) -> DataFrame:
    """Score every document by a ranking learned from labels, and mark the weakest as not kept."""
    documents = spark.read.parquet(given.source)
    labels = spark.read.parquet(given.labels)
    ranker = quality_ranking.fit_quality_ranker(
        documents, quality_ranking.preferences_from_labels(labels)
    )
    strengths = ranker.strengths(documents)
    share = (
        quality_ranking.find_best_drop_fraction(strengths, labels)
        if given.drop_share is None
        else given.drop_share
    )
    return quality_ranking.apply_quantile_cutoff(strengths, share)


def licences(spark: SparkSession, given: Namespace) -> DataFrame:
    """Find the licence notices of every document and name their families."""
    documents = spark.read.parquet(given.source)
    return fit_licence_classifier(documents).scan(documents)


def count_tokens(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count the tokens of every document and of its sentences, or of the columns that it is made of."""
    documents = spark.read.parquet(given.source)
    tokenizer = token_counts.load_tokenizer(given.vocabulary)
    if given.fields:
        return token_counts.count_field_tokens(
            documents, tokenizer, given.fields, rule=given.rule
        )
    return token_counts.count_tokens(documents, tokenizer, rule=given.rule)


def mix(spark: SparkSession, given: Namespace) -> DataFrame:
    """Draw a training set with the sources evened out, in the order in which to train on it."""
    tokens = F.col(given.tokens_column) if given.tokens_column else None
    limits = given.budget, given.target_entropy, given.max_epochs
    return mix_sources(
        spark.read.parquet(given.source), *limits, tokens, seed=given.seed
    ).orderBy("position", "source")


def arc_to_warc(spark: SparkSession, given: Namespace) -> DataFrame:
    """Convert a folder of ARC files to WARC files. The output is the log of all records and their problems."""
    return convert_arc_to_warc(
        spark,
        given.source,
        given.archives,
        least_revisit_bytes=given.least_revisit_bytes,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable[[SparkSession, Namespace], DataFrame], filters: bool = False
    ) -> Callable:
        own = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        own.set_defaults(job=job)
        own.add_argument("source", help="file or folder to read")
        own.add_argument("output", help="new folder for the result")
        if filters:
            own.add_argument(
                "--filter",
                action="store_true",
                help="write the documents that stay, in their columns",
            )
        return own.add_argument

    option = command(near_duplicates, filters=True)
    option("--shingle-words", type=int, default=5)
    option(
        "--threshold",
        type=float,
        default=0.8,
        help="least Jaccard similarity of a link",
    )

    option = command(repeated_passages, filters=True)
    option("--window", type=int, default=20, help="words of the shortest passage")

    option = command(decontaminate, filters=True)
    option("--benchmark", required=True, help="Parquet with item_id and text")
    option("--window", type=int, default=10, help="words of the shortest passage")

    option = command(toxicity, filters=True)
    option("--labels", required=True, help="Parquet with doc_id and toxic")
    option(
        "--examples", help="the documents that the labels refer to, if not the source"
    )
    option(
        "--threshold",
        type=float,
        default=TOXICITY_THRESHOLD,
        help="least score of a toxic text",
    )

    command(quality_rules, filters=True)

    option = command(rank_quality)
    option("--labels", required=True, help="Parquet with doc_id and quality")
    option(
        "--drop-share",
        type=float,
        help="by default the share that contradicts the fewest labels",
    )

    command(licences)

    option = command(count_tokens)
    option(
        "--vocabulary",
        help="file of byte-level BPE ranks, by default one in TOKENIZER_DIR",
    )
    option(
        "--fields",
        nargs="+",
        help="columns that make up a document, joined by line breaks",
    )
    option(
        "--rule",
        choices=token_counts.ALLOCATION_RULES,
        default="largest",
        help="which part gets a token that lies in several",
    )

    option = command(mix)
    option("--budget", type=int, help="tokens to draw, by default as many as there are")
    option(
        "--target-entropy", type=float, default=0.95, help="1 asks for equal weights"
    )
    option(
        "--max-epochs",
        type=float,
        default=4.0,
        help="how often a source may be repeated",
    )
    option(
        "--tokens-column",
        help="column with each document's tokens; by default words are counted",
    )
    option("--seed", type=int, default=0)

    option = command(arc_to_warc)
    option("--archives", required=True, help="new folder for the WARC files")
    option(
        "--least-revisit-bytes",
        type=int,
        default=0,
        help="smaller payloads are stored every time",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    parser = _build_parser()
    given = parser.parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = spark or session_builder("tillbook-corpus").getOrCreate()
    # Most operators do their work before the write would notice.
    if Folder(spark, given.output).has(""):
        parser.error(f"{given.output} exists already")
    given.job(spark, given).write.parquet(given.output)
