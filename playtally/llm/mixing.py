"""Temperature-based mixing: smooth a corpus's source distribution and sample a token budget from it.

A source with token share p gets a weight proportional to p ** exponent, where an exponent of 1 keeps the original
distribution and 0 makes it uniform. Each source is then sampled in shuffled blocks, over as many epochs as it takes
to reach its token quota. Only built-in functions are used, and the result does not depend on partitioning.
"""

import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.llm.corpus import store, row_struct, sanitize_text
from playtally.operators.joins import lookup

# Bisection steps per pass over the sources. Each pass evaluates every midpoint those steps could need.
HALVINGS_PER_PASS = 6
BISECTION_PASSES = 4

# Blocks are sorted in stripes of roughly this size, so that no single task sorts all blocks of a large source.
BLOCKS_PER_STRIPE = 4096


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` with all columns, once per occurrence in `mixing_schedule` with the same options."""
    return _sample_documents(docs, row_struct(docs), **options).select("row.*")


def mixing_schedule(docs: DataFrame, **options) -> DataFrame:
    """Return one row per document read. Sort by `position`, `source` and `token_offset` to get the read order.

    That order keeps blocks contiguous and interleaves the sources evenly. Within a source, no document repeats until
    all have been read once, and the sampled token count differs from the quota by at most half a document.

    Accepts the options of `source_weights`, plus `tokens`, `block_tokens` and `seed`. A document's token count
    defaults to its word count plus an end-of-document token. Counts are clamped to at least one, even with a custom
    `tokens`, so null and empty texts are sampled like any other. Null is treated as a distinct source, duplicate
    rows are separate documents, and empty input produces empty output.
    """
    return _sample_documents(docs, F.struct("doc_id").alias("row"), **options).select(
        "row.doc_id",
        "origin.source",
        "weight",
        "epoch",
        "block",
        "position",
        "token_offset",
        "n_tokens",
    )


def source_weights(
    sources: DataFrame,
    *,
    budget_tokens: int | None = None,
    target_entropy: float = 0.999,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Add `exponent`, `weight` and token `quota` columns to a table with one row and positive `tokens` per source.

    The exponent is lowered from 1 until the weights' entropy reaches `target_entropy`, given as a fraction of the
    uniform distribution's entropy, or until the smallest source would be read `max_epochs` times. The budget defaults
    to the corpus's total token count, and must not exceed `max_epochs` times that.
    """
    num_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    if num_sources == 0:
        return sources.withColumns(
            {"exponent": F.lit(1.0), "weight": F.lit(0.0), "quota": F.col("tokens")}
        )
    budget = total_tokens if budget_tokens is None else budget_tokens
    if not 0 <= budget <= max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total_tokens} within {max_epochs} epochs"
        )

    def is_within_limits(candidate: Row) -> bool:
        entropy = (
            math.log(candidate.mass)
            - candidate.exponent * candidate.log_moment / candidate.mass
        )
        epochs = (
            budget
            * (min_tokens / total_tokens) ** candidate.exponent
            / candidate.mass
            / min_tokens
        )
        return (
            entropy <= target_entropy * math.log(num_sources) + 1e-12
            and epochs <= max_epochs
        )

    share = F.col("tokens") / total_tokens
    steps = 2**HALVINGS_PER_PASS
    raw_weight = F.pow(share, "exponent")
    low, high = 0.0, 1.0
    for _ in range(BISECTION_PASSES):
        exponents = [low + (high - low) * step / steps for step in range(steps + 1)]
        candidates = sorted(
            sources.select("tokens", F.explode(F.lit(exponents)).alias("exponent"))
            .groupBy("exponent")
            .agg(
                F.sum(raw_weight).alias("mass"),
                F.sum(raw_weight * F.log(share)).alias("log_moment"),
            )
            .collect()
        )
        best_index = bisect_left(candidates, True, hi=steps, key=is_within_limits)
        if best_index == 0:
            break
        low, high = exponents[best_index - 1], exponents[best_index]
    return (
        sources.withColumn("exponent", F.lit(candidates[best_index].exponent))
        .withColumn("weight", raw_weight / candidates[best_index].mass)
        .withColumn("quota", F.round(F.col("weight") * budget).cast("long"))
    )


def _sample_documents(
    docs: DataFrame,
    row: Column,
    *,
    tokens: Column | None = None,
    block_tokens: int = 16_384,
    seed: int = 0,
    **limits,
) -> DataFrame:
    """Return each document's `row` once per epoch in which its token midpoint falls within its source's quota."""
    if tokens is None:
        tokens = F.regexp_count(sanitize_text(), F.lit(r"\S+")) + 1
    docs_with_counts = docs.select(
        row,
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
        F.greatest(tokens.cast("long"), F.lit(1)).alias("n_tokens"),
    )
    sizes = store(docs_with_counts.drop("row"))
    sources = store(sizes.groupBy("origin").agg(F.sum("n_tokens").alias("tokens")))
    sources = store(
        source_weights(sources, **limits).withColumn(
            "blocks", F.ceil(F.col("tokens") / block_tokens)
        )
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        return lookup(df, sources, "origin", "inner", skewed_like=sizes).withColumn(
            "block", F.pmod("lot", "blocks")
        )

    blocks = assign_blocks(sizes).groupBy(
        "origin", "tokens", "quota", "blocks", "block"
    )
    permutations = store(
        _permute_blocks(blocks.agg(F.sum("n_tokens").alias("block_tokens")), seed)
    )
    return (
        assign_blocks(docs_with_counts)
        .withColumn(
            "within_block",
            _exclusive_cumsum(
                "n_tokens", Window.partitionBy("origin", "block").orderBy("lot")
            ),
        )
        .join(permutations, ["origin", "block"])
        .withColumn("token_offset", F.col("block_start") + F.col("within_block"))
        .filter("2 * token_offset + n_tokens <= 2 * quota")
        .withColumn("position", F.try_divide("block_start", "quota"))
    )


def _permute_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks per epoch and return the token offsets of those that start within the quota."""
    stripe_keys = ["origin", "epoch", "stripe"]
    epoch_blocks = (
        blocks.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.expr("int(quota div tokens)")))
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "origin", "epoch", "block"))
        .withColumn(
            "stripe", F.pmod("draw", F.ceil(F.col("blocks") / BLOCKS_PER_STRIPE))
        )
    )
    stripe_offsets = (
        epoch_blocks.groupBy(*stripe_keys)
        .agg(F.sum("block_tokens").alias("size"))
        .select(
            *stripe_keys,
            _exclusive_cumsum(
                "size", Window.partitionBy("origin").orderBy("epoch", "stripe")
            ).alias("start"),
        )
    )
    offset_in_stripe = _exclusive_cumsum(
        "block_tokens", Window.partitionBy(*stripe_keys).orderBy("draw", "block")
    )
    return (
        epoch_blocks.join(stripe_offsets, stripe_keys)
        .withColumn("block_start", F.col("start") + offset_in_stripe)
        .filter("block_start < quota")
        .select("origin", "block", "epoch", "block_start")
    )


def _exclusive_cumsum(column: str, order: WindowSpec) -> Column:
    return F.sum(column).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)
