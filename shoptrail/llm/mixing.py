"""Temperature-based sampling of sources, using only DataFrame functions.

A source's weight is its token share raised to an exponent: 1 keeps the natural distribution and 0
makes it uniform. The exponent is found by bisection, stopping when the weights reach a target
entropy or the smallest source would exceed the epoch limit. Each source then fills its token quota
with full epochs and one partial epoch, each a new permutation of its document blocks.

A block's rank in a permutation is a hash, so it can be computed per row. The sampling plan is
therefore one row per source, and the documents themselves are never sorted or grouped.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.timeline import up_to_current_row, with_running
from shoptrail.sources.scratch import staged

# Each Spark job evaluates every possible midpoint for this many bisection steps.
BISECTIONS_PER_JOB = 7
NUM_SEARCH_JOBS = 3


def word_token_count() -> Column:
    """Count the words in `text`, plus one end-of-text token. Null or empty text counts as 1."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1


def mix_sources(
    documents: DataFrame,
    target_bits: float | None = None,
    max_epochs: float = 4.0,
    budget: int | None = None,
    token_count: Column | None = None,
    docs_per_block: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Sample documents by source weight, returning one row per occurrence in the mix.

    Args:
        documents: Rows with `doc_id`, `source` and `text`. Null is treated as a separate source.
            Duplicate rows all count and are sampled together. Empty input gives empty output.
        target_bits: Target entropy of the weights. Defaults to the midpoint between the entropies
            of the natural and uniform distributions.
        max_epochs: Maximum number of passes over any source. Takes precedence over `target_bits`.
        budget: Total tokens in the mix; defaults to the input's token count. No source exceeds
            its quota, and none falls short of it by a whole document.
        token_count: Positive token count per document; defaults to `word_token_count`.
        docs_per_block: Number of documents per block in the largest source.

    Returns:
        `document` (the input row as a struct), `source`, `n_tokens`, `epoch` (from 0), `block`, the
        source's `weight`, the `exponent`, and `place`. Ordering by `place` keeps blocks
        contiguous and interleaves the sources evenly.
    """
    sized_docs = documents.select(
        F.struct("*").alias("document"),
        F.col("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
        (word_token_count() if token_count is None else token_count)
        .cast("long")
        .alias("n_tokens"),
    )
    doc_sizes = staged(sized_docs.drop("document"))
    source_stats = staged(
        doc_sizes.groupBy("source").agg(
            F.sum("n_tokens").alias("supply"), F.count("*").alias("rows")
        )
    )
    total_tokens, max_rows = source_stats.agg(F.sum("supply"), F.max("rows")).first()
    total_tokens = total_tokens or 0
    max_rows = max_rows or 1
    budget = total_tokens if budget is None else budget
    if budget > max_epochs * total_tokens > 0:
        raise ValueError(
            f"{total_tokens} tokens cannot fill {budget} within {max_epochs} epochs"
        )
    exponent, normalizer = (
        _find_sampling_exponent(source_stats, target_bits, max_epochs, budget)
        if total_tokens
        else (1.0, 1.0)
    )

    weight = F.pow("supply", F.lit(exponent)) / normalizer
    quotas = source_stats.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )
    quotas = quotas.withColumn("whole_epochs", F.expr("quota div supply"))
    block = F.pmod("lot", F.lit(math.ceil(max_rows / docs_per_block)))

    def block_rank(epoch_col: str) -> Column:
        return F.xxhash64(F.lit(seed), "source", epoch_col, block)

    cutoffs = _find_partial_epoch_cutoffs(
        _join_on_source(doc_sizes, quotas), block_rank("whole_epochs")
    )
    sampled = _join_on_source(
        sized_docs, staged(_join_on_source(quotas, cutoffs, "left"))
    )
    position = F.struct(block_rank("whole_epochs").alias("rank"), "lot")
    num_epochs = F.col("whole_epochs") + F.when(position <= F.col("cut"), 1).otherwise(
        0
    )
    sampled = sampled.withColumn(
        "epoch", F.explode(F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1)))
    )
    fractional_epoch = F.col("epoch") + block_rank("epoch") / 2.0**64 + 0.5
    return sampled.select(
        "document",
        "source",
        "n_tokens",
        "epoch",
        block.alias("block"),
        "weight",
        F.lit(exponent).alias("exponent"),
        F.try_divide(fractional_epoch * F.col("supply"), "quota").alias("place"),
    )


def _find_sampling_exponent(
    source_stats: DataFrame, target_bits: float | None, max_epochs: float, budget: int
) -> tuple[float, float]:
    """Return the exponent and its normalizer, the sum of source token counts raised to it.

    Entropy and epoch count both increase as the exponent decreases, so bisection finds whichever
    limit is reached first.
    """
    low, high, num_steps = 0.0, 1.0, 2**BISECTIONS_PER_JOB
    for _ in range(NUM_SEARCH_JOBS):
        exponents = [
            high - (high - low) * step / num_steps for step in range(num_steps + 1)
        ]
        trials = _evaluate_exponents(source_stats, exponents, budget)
        if target_bits is None:
            target_bits = (trials[0].bits + trials[-1].bits) / 2
        limit_reached = [
            trial.bits >= target_bits or trial.epochs > max_epochs for trial in trials
        ]
        stop_idx = limit_reached.index(True) if any(limit_reached) else num_steps
        before = trials[max(stop_idx - 1, 0)]
        after = trials[stop_idx]
        low, high = after.exponent, before.exponent
        if stop_idx == 0 or not any(limit_reached):
            break
    best_trial = after if after.epochs <= max_epochs else before
    return best_trial.exponent, best_trial.mass


def _evaluate_exponents(
    source_stats: DataFrame, exponents: list[float], budget: int
) -> list:
    """Compute the entropy and maximum source epoch count per exponent, largest exponent first."""
    raw_weight = F.pow("supply", "exponent")
    normalizer = F.sum(raw_weight)
    by_exponent = source_stats.withColumn(
        "exponent", F.explode(F.lit(exponents))
    ).groupBy("exponent")
    metrics = by_exponent.agg(
        normalizer.alias("mass"),
        F.round(
            F.log2(normalizer) - F.sum(raw_weight * F.log2(raw_weight)) / normalizer, 12
        ).alias("bits"),
        (F.max(raw_weight / F.col("supply")) * budget / normalizer).alias("epochs"),
    )
    return sorted(metrics.collect(), reverse=True)


def _find_partial_epoch_cutoffs(doc_sizes: DataFrame, rank: Column) -> DataFrame:
    """Return the position of the last document that fits in each source's quota, as `cut`."""
    remaining_quota = (F.col("quota") % F.col("supply")).alias("rest")
    by_position = doc_sizes.groupBy(
        "source", remaining_quota, rank.alias("rank"), "lot"
    )
    running_totals = with_running(
        by_position.agg(F.sum("n_tokens").alias("n_tokens")),
        ["source"],
        ["rank", "lot"],
        lambda rank: F.shiftright(rank, 52),
        spent=up_to_current_row(F.sum, F.col("n_tokens")),
    )
    within_quota = running_totals.filter("spent <= rest")
    return within_quota.groupBy("source").agg(
        F.max(F.struct("rank", "lot")).alias("cut")
    )


def _join_on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    join_condition = F.col("source").eqNullSafe(F.col("of_source"))
    return left.join(
        right.withColumnRenamed("source", "of_source"), join_condition, how
    ).drop("of_source")
