"""Mix sources to target weights by upsampling and downsampling their documents. Runs entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.frames import (
    derive_columns,
    join_lookup,
    deterministic_uniform,
    word_count,
)
from hashmark.operators.joins import broadcast_if_small, join_groups
from hashmark.operators.running import with_row_number
from hashmark.session import checkpoint_df

# Decimal sums are independent of row order, which keeps the targets deterministic.
WEIGHT_TYPE = "decimal(28, 12)"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.lit(0).alias("corpus"), "source").distinct()
    numbered = with_row_number(
        sources, [F.asc_nulls_last("source")], ["corpus"], "place"
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def source_targets(
    docs: DataFrame, weights: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Compute each source's ``source_size`` in words and the ``target`` number of words to sample from it.

    Allocates ``budget`` times the total word count across sources by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed until no target exceeds its cap or all are capped.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(word_count(F.col("text"))).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast(WEIGHT_TYPE)).alias("weight")
    )
    sources = checkpoint_df(
        join_groups(sizes, source_weights, ["source"], "left").withColumn(
            "weight", F.greatest("weight", F.lit(0))
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_rate * size <= words_per_weight * weight
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        next_words_per_weight = (
            budget * total_size - max_rate * (capped_size or 0)
        ) / float(uncapped_weight)
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped
    target = F.least(max_rate * size, words_per_weight * weight)
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in a mix of sources with the given ``weights``.

    Adds the document's ``size`` in words, its source's ``source_size``, ``target`` (see
    ``source_targets``) and sampling ``rate``, and ``copies``, the stochastically rounded rate.
    Rounding uses a hash of ``seed``, ``doc_id`` and the text, so it is deterministic.

    ``weights`` has the columns ``source`` and ``weight``. Weights for the same source are summed, and a
    source without a positive weight gets no copies. Null is treated as its own source. Null and blank texts
    have size 0 and use their source's rate, which is 0 if the source has no words. Duplicate rows are all
    counted and get the same random value; rows with a null ``doc_id`` are sampled by their text. Empty input
    returns an empty DataFrame.
    """
    targets = source_targets(docs, weights, budget, max_rate).withColumnRenamed(
        "source", "key"
    )
    random_value = deterministic_uniform(seed, F.col("doc_id"), F.col("text"))

    def build_sampling_columns(source):
        rate = F.coalesce(
            F.try_divide(source["target"], source["source_size"]), F.lit(0.0)
        )
        rate = F.least(rate, F.lit(float(max_rate)))
        return {
            "size": word_count(F.col("text")),
            "source_size": source["source_size"],
            "target": source["target"],
            "rate": rate,
            "copies": F.floor(rate)
            + (random_value < rate - F.floor(rate)).cast("bigint"),
        }

    return join_lookup(
        docs, F.col("source"), broadcast_if_small(targets), build_sampling_columns
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode each row of the ``plan_mix`` output into ``copies`` rows, numbered from 1 in ``copy_no``."""
    copy_numbers = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return derive_columns(
        mix_plan.filter(F.col("copies") > 0),
        copy_numbers,
        lambda copy_no: {"copy_no": copy_no},
    )
