"""Temperature-based source mixing, using only built-in Spark functions.

A source's weight is its token share raised to an exponent and then normalised: 1 keeps the original distribution
and 0 weights all sources equally. Bisection finds the exponent that meets a target entropy, subject to a limit on
epochs per source. Each source then fills its quota of the token budget with blocks of documents, which are
reshuffled every epoch.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.expressions import words
from tillbook.operators.joins import skew_aware_join
from tillbook.sources.scratch import Workspace, stage

_RESULT_COLUMNS = ("n_tokens", "epoch", "position")
_HALVINGS_PER_PASS, _PASSES = 6, 4
_BAND_BITS = 10
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def compute_mixing_exponent(
    sources: DataFrame, budget: int, target_entropy: float, max_epochs: float
) -> float:
    """Return the largest exponent that reaches the target entropy or, if that exceeds ``max_epochs`` for any source,
    the smallest that stays within it. Entropy and the maximum epoch count both decrease as the exponent increases.

    ``sources`` must have positive ``tokens``. It is never collected to the driver, as it may have millions of rows.
    Each pass evaluates all midpoints of several bisection steps at once.
    """
    num_sources, min_tokens = sources.agg(F.count("*"), F.min("tokens")).first()
    if num_sources < 2:
        return 1.0
    low = 0.0
    high = 1.0
    num_steps = 2**_HALVINGS_PER_PASS
    for _ in range(_PASSES):
        grid = sources.select(
            "tokens", F.explode(F.sequence(F.lit(0), F.lit(num_steps))).alias("step")
        )
        grid = grid.withColumn(
            "exponent", low + F.col("step") * ((high - low) / num_steps)
        )
        raw_weight = F.pow("tokens", "exponent")
        exponent = F.col("exponent")
        entropy = (
            F.log(F.sum(raw_weight))
            - F.sum(raw_weight * F.log(raw_weight)) / F.sum(raw_weight)
        ) / math.log(num_sources)
        required_epochs = (
            F.pow(float(min_tokens), exponent - 1) / F.sum(raw_weight) * budget
        )
        # Entropy is too flat near its maximum to compare reliably, so test the exponent when the target is 1.
        below_target = exponent > 0 if target_entropy == 1 else entropy < target_entropy
        within_epoch_limit = required_epochs <= max_epochs * _ROUNDING_TOLERANCE_FACTOR
        trials = sorted(
            grid.groupBy(exponent)
            .agg(below_target.alias("uneven"), within_epoch_limit.alias("allowed"))
            .collect()
        )
        upper_index = next(
            (i for i, trial in enumerate(trials) if trial.uneven and trial.allowed),
            None,
        )
        if not upper_index:
            return high if upper_index is None else low
        lower_trial = trials[upper_index - 1]
        low = lower_trial.exponent
        high = trials[upper_index].exponent
    return low if lower_trial.allowed else high


def plan_mix(
    sources: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` columns to a DataFrame of ``source`` and ``tokens``.

    ``target_entropy`` is normalised: 1 requests equal weights, or the most uniform that ``max_epochs`` allows. The
    budget defaults to the corpus size and must not exceed ``max_epochs`` times it. Sources with no tokens are dropped.
    """
    sources = sources.filter("tokens > 0")
    total_tokens = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total_tokens if budget is None else budget
    if (
        not 0 <= target_entropy <= 1
        or budget < 0
        or budget > max_epochs * total_tokens > 0
    ):
        raise ValueError(
            "The target entropy must be between 0 and 1, and the budget within max_epochs of the corpus."
        )
    exponent = compute_mixing_exponent(sources, budget, target_entropy, max_epochs)
    raw_weight = F.pow("tokens", exponent)
    weight = raw_weight / (sources.agg(F.sum(raw_weight)).first()[0] or 1.0)
    quota = F.floor(weight * budget * _ROUNDING_TOLERANCE_FACTOR)
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _exclusive_token_cumsum(
    tokens: str, partition_cols: list[str], *order_cols: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(tokens).over(window) - F.col(tokens)


def _assign_blocks(df: DataFrame, plan: DataFrame, block_tokens: int) -> DataFrame:
    """Hash each source's rows into blocks of about ``block_tokens`` tokens, to avoid skew from a dominant source."""
    block_counts = plan.select(
        "source", F.ceil(F.col("tokens") / block_tokens).alias("blocks")
    )
    joined = skew_aware_join(df, block_counts, ["source"])
    return joined.withColumn("block", F.xxhash64("source", F.pmod("lot", "blocks")))


def _schedule_blocks(blocks: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Return a row per scheduled block and ``epoch``, with the tokens of its source's ``quota`` already ``spent``.

    The running total over the shuffled blocks is built from per-band totals, so no task sorts all blocks of a source.
    """
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) DIV tokens").cast("int"))
    block_epochs = skew_aware_join(
        blocks, plan.filter("quota > 0"), ["source"]
    ).withColumn("epoch", F.explode(epochs))
    block_epochs = block_epochs.withColumn(
        "turn", F.xxhash64(F.lit(seed), "block", "epoch")
    )
    block_epochs = block_epochs.withColumn(
        "band", F.shiftright("turn", 64 - _BAND_BITS)
    )
    band_keys = ["source", "epoch", "band"]
    bands = block_epochs.groupBy(*band_keys).agg(F.sum("size").alias("size"))
    bands = bands.select(
        *band_keys,
        _exclusive_token_cumsum("size", ["source", "epoch"], "band").alias(
            "before_band"
        )
    )
    tokens_spent = (
        F.col("epoch") * F.col("tokens")
        + F.col("before_band")
        + _exclusive_token_cumsum("size", band_keys, "turn", "block")
    )
    scheduled = skew_aware_join(block_epochs, bands, band_keys).select(
        "block", "epoch", "quota", tokens_spent.alias("spent")
    )
    return scheduled.filter("spent < quota")


def mix_sources(
    documents: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    block_tokens: int = 2**16,
    seed: int = 0,
) -> DataFrame:
    """Sample a training set of whole documents, weighting each ``source`` according to ``plan_mix``.

    ``tokens`` is each document's size and defaults to its word count. Returns one row per sampled document and epoch,
    with all input columns plus ``n_tokens``, ``epoch`` (0-based) and ``position``, overwriting any of the same name.
    ``position`` runs from 0 to 1 within each source, so sorting by it interleaves the sources by weight.

    Each quota is filled to within one document and never exceeded. Within a source, per-document sample counts
    differ by at most one. A null source is treated like any other, duplicate rows count as separate documents, and
    documents with no tokens are never sampled. The result depends on ``seed`` but not on the input partitioning.
    """
    token_count = (F.size(words("text")) if tokens is None else tokens).cast("long")
    payload = F.struct("*").dropFields(*_RESULT_COLUMNS)
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = documents.select(
        payload.alias("row"),
        "source",
        F.greatest(token_count, F.lit(0)).alias("size"),
        doc_hash.alias("lot"),
    )
    with Workspace(documents.sparkSession) as workspace:
        doc_sizes = workspace.stage(rows.drop("row"))
        sources = workspace.stage(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
        )
        plan = stage(plan_mix(sources, budget, target_entropy, max_epochs))
        blocks = (
            _assign_blocks(doc_sizes, plan, block_tokens)
            .groupBy("source", "block")
            .agg(F.sum("size").alias("size"))
        )
        schedule = stage(_schedule_blocks(blocks, plan, seed))

    offset = _exclusive_token_cumsum("size", ["block"], "lot")
    sampled = (
        _assign_blocks(rows, plan, block_tokens)
        .withColumn("offset", offset)
        .join(schedule, "block")
    )
    start = F.col("spent") + F.col("offset")
    sampled = sampled.filter(
        (F.col("size") > 0) & (start + F.col("size") <= F.col("quota"))
    )
    return sampled.select(
        "row.*",
        F.col("size").alias("n_tokens"),
        "epoch",
        (start / F.col("quota")).alias("position"),
    )
