"""Partition loosely similar sets, such as pages from one template, into small buckets without missing a matching pair.

Shingles that occur in the same sets, such as a filled-in template slot, are merged into one token weighted by their count.
Each set orders its tokens by ascending frequency. The tokens that two sets share, in that order, form their path. A matching
set can skip only a little weight, so it has few possible path prefixes, and it is assigned to the bucket of each.

A one-token path is the standard prefix filter. A large bucket is split by the next token of the path. Buckets shrink
geometrically while the skipped weight accumulates, so the number of buckets per set grows only polynomially with depth.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.operators.joins import broadcast_if_small, union_all
from hashmark.session import stored

# A split must reduce a bucket's cost by at least 25%, so the number of levels is logarithmic.
SPLIT_COST_THRESHOLD = 0.75


def path_buckets(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return ``bucket``, ``key`` and ``n_blocks`` such that any two matching sets with different ``root`` share a bucket.

    ``sets`` has ``key``, ``shingles``, ``size``, ``root`` (its connected component so far) and ``load`` (the
    fraction of a block that it fills). A bucket that is not worth splitting stays whole, with multiple blocks.
    """
    tokens = stored(_shared_tokens(sets))
    zero = F.lit(0).cast("bigint")
    initial = sets.select("key", "size", "root", "load").withColumns(
        dict.fromkeys(("bucket", "shared", "passed"), zero)
    )
    members, finalized = (
        _extend_paths(
            _with_next_tokens(_with_bucket_stats(initial), tokens, threshold_percent)
        ),
        [],
    )
    while True:
        oversized = _with_next_tokens(
            members.filter(tiles_per_member() > 1), tokens, threshold_percent
        )
        costs = oversized.groupBy("bucket").agg(
            F.sum(F.size("next")).alias("n_next"),
            (SPLIT_COST_THRESHOLD * F.sum(tiles_per_member())).alias("allowed"),
        )
        # A bucket at the end of a path cannot be split, so its members must be compared within it.
        candidates = stored(costs.filter("n_next > 0 AND n_next <= allowed"))
        if candidates.isEmpty():
            return union_all(
                df.select("bucket", "key", "n_blocks") for df in (*finalized, members)
            )
        children = _extend_paths(oversized.join(candidates, "bucket", "left_semi"))
        split_costs = children.groupBy(F.col("parent").alias("bucket")).agg(
            F.sum(tiles_per_member()).alias("needed")
        )
        to_split = stored(
            candidates.join(split_costs, "bucket", "left")
            .filter("coalesce(needed, 0) <= allowed")
            .select("bucket")
        )
        finalized.append(members.join(to_split, "bucket", "left_anti"))
        members = children.join(to_split.toDF("parent"), "parent", "left_semi")


def tiles_per_member() -> Column:
    """Return a member's replication factor: one tile for each other block in its bucket, and at least one."""
    return F.greatest(F.col("n_blocks") - 1, F.lit(1))


def assign_tiles(members: DataFrame) -> DataFrame:
    """Return ``key``, ``bucket`` and ``tile`` rows. A tile is a pair of blocks in a bucket, or its only block."""
    n_blocks, step = F.col("n_blocks"), F.col("step")
    block = F.pmod(F.xxhash64("key", "bucket"), n_blocks)
    other = (block + step) % n_blocks
    replicas = members.withColumn(
        "step", F.explode(F.sequence(F.lit(1), tiles_per_member()))
    )
    return replicas.select(
        "key",
        "bucket",
        (F.least(block, other) * n_blocks + F.greatest(block, other)).alias("tile"),
    )


def _shared_tokens(sets: DataFrame) -> DataFrame:
    """Return the ``tokens`` each ``key`` shares with other sets, with their ``weight`` and the total weight ``before`` them.

    A token is identified by a hash of the keys that contain it. A collision would only underestimate the skipped weight.
    Every list ends with the same zero-weight sentinel, so two sets with no further common token still share a bucket.
    """
    shingles = sets.select("key", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("name")
    )
    shared_shingles = shingles.join(
        broadcast_if_small(shingle_stats.filter("n > 1")), "shingle"
    )
    token_weights = shared_shingles.groupBy("key", "size", "n", "name").agg(
        F.count("*").alias("weight")
    )
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("key").orderBy(F.desc("n"), F.desc("name"))
    )
    tokens_by_key = token_weights.withColumn(
        "before", F.col("size") - suffix_weight
    ).groupBy("key", "size")
    sentinel = F.expr("named_struct('name', 0L, 'weight', 0L, 'before', bigint(size))")
    token_list = F.array_append(
        F.collect_list(F.struct("name", "weight", "before")), sentinel
    )
    return tokens_by_key.agg(token_list.alias("tokens")).drop("size")


def _with_next_tokens(
    members: DataFrame, tokens: DataFrame, threshold_percent: int
) -> DataFrame:
    """Add ``next``: the tokens that a member can skip to and still match the smallest set in its bucket."""
    size = F.col("size").cast("bigint")

    def is_reachable(token: Column) -> Column:
        max_overlap = F.col("shared") + size - token["before"]
        can_match = (100 * max_overlap >= threshold_percent * size) & (
            (100 + threshold_percent) * max_overlap
            >= threshold_percent * (size + F.col("smallest"))
        )
        return (token["before"] >= F.col("passed")) & can_match

    return (
        members.join(tokens, "key")
        .withColumn("next", F.filter("tokens", is_reachable))
        .drop("tokens")
    )


def _extend_paths(members: DataFrame) -> DataFrame:
    """Extend each path by one token and return the child buckets' members, with the previous bucket as ``parent``."""
    extended = members.withColumn("token", F.explode("next")).selectExpr(
        *("key", "size", "root", "load"),
        "bucket AS parent",
        "xxhash64(bucket, token.name) AS bucket",
        "shared + token.weight AS shared",
        "token.before + greatest(token.weight, 1) AS passed",
    )
    return _with_bucket_stats(stored(extended))


def _with_bucket_stats(members: DataFrame) -> DataFrame:
    """Add each bucket's ``smallest`` set size and ``n_blocks``. Drop buckets whose members are all in one component."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("size").alias("smallest"),
        F.ceil(F.sum("load")).alias("n_blocks"),
        (F.min("root") != F.max("root")).alias("is_open"),
    )
    return members.join(
        stored(bucket_stats.filter("is_open").drop("is_open")), "bucket"
    )
