"""Group documents by Jaccard similarity of word shingles, with no false negatives and without materializing pairs.

1. Texts that share a PartEnum signature form a bucket. Buckets with the same first member, the pivot,
   merge into a neighbourhood.
2. Boilerplate and large clusters of near-duplicates produce oversized buckets. Their members are matched by
   prefix filtering on their rarest shingles instead, which is also exact and yields more neighbourhoods.
3. Tasks compare the sets of a neighbourhood in blocks of bounded size and return spanning trees.
4. Cross-block comparisons run only for members not yet connected to their neighbourhood's pivot,
   so a cluster of any size costs one comparison block per few hundred members.
5. This would be quadratic when many members stay unconnected, as with pages built from one template. Such
   neighbourhoods are split again by additional shingles that linked sets must share; see ``shared_paths``.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hashmark.functions.columns import column
from hashmark.llm.batches import to_list_array, apply_text_udf, slice_batch
from hashmark.llm.components import connected_components
from hashmark.llm.frames import has_word, join_lookup, temp_column_name, text_key
from hashmark.llm.partenum import shingle_sets, signatures
from hashmark.llm.shared_paths import path_buckets, assign_tiles, tiles_per_member
from hashmark.llm.words import expand_run_lengths
from hashmark.operators.joins import broadcast_if_small
from hashmark.session import stored

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
MAX_BUCKET_SIZE = 24
BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 512
# A neighbourhood with more blocks of unconnected members than this is considered sparse.
MAX_OUTER_BLOCKS = 2
MATRIX_COLUMNS = 4096
SIGNATURE_BATCH_BYTES = 8 << 20


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    A document's shingle set holds its distinct sequences of ``width`` words, with ASCII letters lowercased. A
    shorter document is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``percent`` percent.

    A null or blank text has an empty set, is never linked and keeps its own id. Linking depends on texts, not
    ids: duplicate rows get the same result, rows that only share an id are separate documents, and rows with a
    null id are linked normally but never supply the component id. Empty input gives empty output.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(shingles) for shingles in shingle_sets(texts, width)], pa.int64()
        )

    def build_outputs(group: Column) -> dict[str, Column]:
        return {
            "n_shingles": apply_text_udf(count_shingles, "bigint", F.col("text")),
            "component_id": F.coalesce(group["component_id"], F.col("doc_id")),
        }

    groups = _build_duplicate_groups(docs, width, percent).select("key", "component_id")
    return join_lookup(
        docs, text_key(F.col("text")), broadcast_if_small(groups), build_outputs
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving the columns of ``docs``.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by text digest and
    then by the other columns. Rows without words are always kept.
    """
    groups = broadcast_if_small(_build_duplicate_groups(docs, width, percent))
    key_col = temp_column_name()
    n_candidates_col = temp_column_name()

    def mark_candidates(group: Column) -> dict[str, Column]:
        is_canonical = group["is_winner"] & F.col("doc_id").eqNullSafe(
            group["component_id"]
        )
        return {
            key_col: group["key"],
            n_candidates_col: F.when(group.isNull(), 1).when(
                is_canonical, group["n_first_rows"]
            ),
        }

    marked = join_lookup(docs, text_key(F.col("text")), groups, mark_candidates)
    unique_rows = marked.filter(F.col(n_candidates_col) == 1).drop(
        key_col, n_candidates_col
    )
    if groups.filter("is_winner AND n_first_rows > 1").isEmpty():
        return unique_rows
    row = F.struct(*map(column, docs.columns))
    resolved_ties = (
        marked.filter(F.col(n_candidates_col) > 1)
        .groupBy(key_col)
        .agg(F.min_by(row, F.to_json(row)).alias("row"))
    )
    return unique_rows.union(resolved_ties.select("row.*"))


def find_text_components(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Return the connected components of the distinct texts as ``key`` and ``root`` (see ``text_key``)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent"
        )
    texts = docs.select(text_key(F.col("text")).alias("key"), "text").filter(
        has_word(F.col("text"))
    )
    # The 64-bit id only routes rows. A hash collision is safe: both texts would be fetched and compared.
    texts = texts.withColumn("id", F.xxhash64("key"))
    neighbours = stored(_signature_neighbours(texts, width, percent))
    sets = stored(_build_shingle_sets(texts, neighbours.select("id").distinct(), width))
    overflow_ids = broadcast_if_small(neighbours.filter("pivot IS NULL").select("id"))
    prefix_neighbours = _rare_shingle_neighbours(
        sets.join(overflow_ids, "id", "left_semi"), percent
    )
    return _verified_components(
        stored(neighbours.dropna().unionByName(prefix_neighbours).distinct()),
        sets,
        percent,
    )


def _build_duplicate_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``key``, ``component_id`` and tie-breaking columns for each text with exact or near-duplicates.

    ``is_winner`` marks the component's canonical text, and ``n_first_rows`` counts that text's rows whose
    ``doc_id`` is the component id.
    """
    row_counts = (
        docs.filter(has_word(F.col("text")))
        .groupBy(text_key(F.col("text")).alias("key"), "doc_id")
        .count()
    )
    first_row = F.min(
        F.struct(
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            "key",
            F.col("count").alias("n"),
        )
    )
    texts = row_counts.groupBy("key").agg(
        first_row.alias("first"), F.sum("count").alias("n_rows")
    )
    with_roots = stored(
        texts.join(
            find_text_components(docs, width, percent), "key", "left"
        ).withColumn("root", F.coalesce("root", "key"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("winner"), F.sum("n_rows").alias("n_all")
    )
    return with_roots.join(stored(components.filter("n_all > 1")), "root").select(
        "key",
        F.col("winner.doc_id").alias("component_id"),
        (F.col("winner.key") == F.col("key")).alias("is_winner"),
        F.col("winner.n").alias("n_first_rows"),
    )


def _signature_neighbours(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each ``id`` with the ``pivot`` of every bucket it shares, or a null pivot for an oversized bucket."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first_idx = np.unique(batch["id"].to_numpy(), return_index=True)
            distinct = batch["text"].take(first_idx)
            for chunk in slice_batch(distinct, SIGNATURE_BATCH_BYTES, len(distinct)):
                text_sigs = [
                    signatures(s, percent)
                    for texts in slice_batch(chunk)
                    for s in shingle_sets(texts, width)
                ]
                member_ids = np.repeat(ids[: len(chunk)], [len(s) for s in text_sigs])
                ids = ids[len(chunk) :]
                yield _prune_hot_signatures(np.concatenate(text_sigs), member_ids)

    # Sorting puts duplicates in the same batch and ensures that a retried task prunes the same hot signatures.
    sorted_texts = texts.select("id", "text").sortWithinPartitions("id")
    signature_rows = sorted_texts.mapInArrow(
        compute_signatures, "signature bigint, id bigint, crowded boolean"
    )
    partitioned = signature_rows.repartition("signature").sortWithinPartitions(
        "signature"
    )
    return partitioned.mapInArrow(_read_buckets, "pivot bigint, id bigint").distinct()


def _prune_hot_signatures(sigs: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Prune signatures that already exceed the bucket size limit within one batch, to avoid shuffle skew.

    A single marker row flags the bucket as oversized. Each member is flagged in a bucket keyed by its own id.
    """
    sorted_sigs = np.sort(sigs)
    hot_sigs = np.unique(
        sorted_sigs[MAX_BUCKET_SIZE:][
            sorted_sigs[MAX_BUCKET_SIZE:] == sorted_sigs[:-MAX_BUCKET_SIZE]
        ]
    )
    is_hot = pc.is_in(sigs, pa.array(hot_sigs)).to_numpy(False)
    marker_sigs, first_idx = np.unique(sigs[is_hot], return_index=True)
    member_ids = np.unique(ids[is_hot])
    columns = {
        "signature": np.concatenate([sigs[~is_hot], marker_sigs, member_ids]),
        "id": np.concatenate([ids[~is_hot], ids[is_hot][first_idx], member_ids]),
    }
    n_unflagged = len(sigs) - is_hot.sum()
    return pa.record_batch(
        {**columns, "crowded": np.arange(len(columns["id"])) >= n_unflagged}
    )


def _read_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream rows sorted by signature, buffering at most ``MAX_BUCKET_SIZE`` members of an incomplete bucket."""
    pending = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
    for batch in chain(batches, [None]):
        incoming = (
            pending
            if batch is None
            else [values.to_numpy(False) for values in batch.columns]
        )
        sigs, ids, flagged = (
            pending
            if batch is None
            else map(np.concatenate, zip(pending, incoming, strict=True))
        )
        if not len(sigs):
            continue
        is_incomplete = (sigs == sigs[-1]) & (batch is not None)
        is_repeat = sigs[1:] == sigs[:-1]
        candidate_idx = np.flatnonzero(
            np.append(is_repeat, False)
            | np.append(False, is_repeat)
            | flagged
            | is_incomplete
        )
        if not len(candidate_idx):
            continue
        rows = candidate_idx[
            np.lexsort(
                (~flagged[candidate_idx], ids[candidate_idx], sigs[candidate_idx])
            )
        ]
        rows = rows[
            np.append(
                True,
                (sigs[rows][1:] != sigs[rows][:-1]) | (ids[rows][1:] != ids[rows][:-1]),
            )
        ]
        _, bucket_starts, bucket_idx, sizes = np.unique(sigs[rows], True, True, True)
        is_oversized = (
            (sizes > MAX_BUCKET_SIZE)
            | np.logical_or.reduceat(flagged[rows], bucket_starts)
        )[bucket_idx]
        is_ready = is_oversized | ((sizes[bucket_idx] > 1) & ~is_incomplete[rows])
        pivots = pa.array(
            ids[rows][bucket_starts][bucket_idx][is_ready], mask=is_oversized[is_ready]
        )
        members = pa.table({"pivot": pivots, "id": ids[rows][is_ready]})
        yield from members.group_by(["pivot", "id"], use_threads=False).aggregate(
            []
        ).to_batches()
        pending_idx = np.flatnonzero(is_incomplete[rows])[
            : 1 if is_oversized[-1] else MAX_BUCKET_SIZE
        ]
        pending = [
            sigs[rows][pending_idx],
            ids[rows][pending_idx],
            is_oversized[pending_idx],
        ]


def _build_shingle_sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Return ``key``, ``id``, ``shingles`` and ``size`` for each distinct text whose id is in ``ids``."""

    def compute_shingles(text_batch: pa.Array) -> pa.Array:
        sets = shingle_sets(text_batch, width)
        return to_list_array(
            [len(s) for s in sets], np.concatenate(sets).view(np.int64)
        )

    selected = texts.join(broadcast_if_small(ids), "id", "left_semi").dropDuplicates(
        ["key", "id"]
    )
    sets = selected.select(
        "key",
        "id",
        apply_text_udf(compute_shingles, "array<bigint>", F.col("text")).alias(
            "shingles"
        ),
    )
    return sets.withColumn("size", F.size("shingles"))


def _rare_shingle_neighbours(sets: DataFrame, percent: int) -> DataFrame:
    """Build neighbourhoods that cover every linked pair of ``sets``, using the pair's rarest shared shingle.

    That shingle's ``rest`` in either set is an upper bound on the intersection, so it must be large enough for
    the two set sizes to reach the threshold.
    """
    prefixes = stored(_rare_prefixes(sets, percent))
    # Use the most typical member as the pivot, since it is the most likely to link to all the others.
    buckets = prefixes.groupBy("shingle").agg(
        F.max(F.struct("typicality", "id"))["id"].alias("pivot"),
        F.min("size").alias("smallest"),
        F.count("*").alias("n_members"),
    )
    can_link = (100 + percent) * F.col("rest") >= percent * (
        F.col("size") + F.col("smallest")
    )
    members = prefixes.join(stored(buckets.filter("n_members > 1")), "shingle").filter(
        can_link
    )
    return members.filter("pivot != id").select(
        "pivot", F.explode(F.array("pivot", "id")).alias("id")
    )


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: its non-unique shingles that could be the rarest one shared with a linked set.

    With shingles ordered rarest first, ``rest`` is the suffix length including the current shingle. ``typicality``
    is the set's mean shingle frequency. Counts and lookups are done in blocks, so a cluster's common shingles are
    shuffled once per block.
    """

    def extract_prefixes(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        lists = block["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        shingles = lists.flatten()
        counts = (
            shared_counts["n"]
            .take(pc.index_in(shingles, shared_counts["shingle"]))
            .fill_null(1)
            .to_numpy()
        )
        set_idx, offsets = expand_run_lengths(sizes)
        rarity_order = np.lexsort((shingles.to_numpy(), counts, set_idx))
        suffix_lengths = sizes[set_idx] - offsets
        in_prefix = (counts[rarity_order] > 1) & (
            100 * suffix_lengths >= percent * sizes[set_idx]
        )
        return pa.table(
            {
                "id": block["id"].take(set_idx[in_prefix]),
                "size": sizes[set_idx[in_prefix]],
                "shingle": shingles.take(rarity_order[in_prefix]),
                "rest": suffix_lengths[in_prefix],
                "typicality": (np.bincount(set_idx, counts) / sizes)[
                    set_idx[in_prefix]
                ],
            }
        )

    n_blocks = (sets.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES + 1
    blocks = sets.select(
        F.pmod("id", F.lit(n_blocks)).alias("block"), "id", "shingles"
    ).groupBy("block")
    shared_counts = _shared_shingles(blocks, n_blocks).groupBy("block")
    schema = "id bigint, size bigint, shingle bigint, rest bigint, typicality double"
    return blocks.cogroup(shared_counts).applyInArrow(extract_prefixes, schema)


def _shared_shingles(blocks: GroupedData, n_shards: int) -> DataFrame:
    """Return each ``block``'s distinct shingles that occur in at least two sets overall, with that count as ``n``.

    Each block emits its partial counts as one array per shingle shard. Each shard sums them and returns only
    the shared shingles, so the many shingles unique to one set are shuffled just once.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            block["shingles"].combine_chunks().flatten().to_numpy(), return_counts=True
        )
        shard_order = np.argsort(shingles % n_shards, kind="stable")
        shards, lengths = np.unique(shingles % n_shards, return_counts=True)
        lists = {
            "shingles": to_list_array(lengths, shingles[shard_order]),
            "counts": to_list_array(lengths, counts[shard_order]),
        }
        return pa.table(
            {
                "shard": shards,
                "block": pa.repeat(block["block"][0], len(shards)),
                **lists,
            }
        )

    def merge_counts(shard: pa.Table) -> pa.Table:
        shingles, counts = (
            shard[name].combine_chunks() for name in ("shingles", "counts")
        )
        shingle_idx = pc.dictionary_encode(shingles.flatten()).indices.to_numpy()
        totals = np.bincount(shingle_idx, counts.flatten().to_numpy()).astype(np.int64)[
            shingle_idx
        ]
        source_blocks = shard["block"].take(shingles.value_parent_indices())
        return pa.table(
            {"block": source_blocks, "shingle": shingles.flatten(), "n": totals}
        ).filter(totals > 1)

    partial_counts = blocks.applyInArrow(
        count_shingles,
        "shard bigint, block bigint, shingles array<bigint>, counts array<bigint>",
    )
    return stored(
        partial_counts.groupBy("shard").applyInArrow(
            merge_counts, "block bigint, shingle bigint, n bigint"
        )
    )


def _verified_components(
    neighbours: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    members = neighbours.join(sets.select("id", "key", "size"), "id")
    members = stored(members.join(_block_counts(members, "n_blocks"), "pivot"))
    is_pivot = F.col("id") == F.col("pivot")
    blocks = F.when(is_pivot, _all_blocks("n_blocks")).otherwise(
        F.array(_assigned_block("n_blocks"))
    )
    initial_blocks = members.select("key", "pivot", F.explode(blocks).alias("block"))
    components = connected_components(_compare(initial_blocks, sets, percent))

    multi_block_members = members.filter("n_blocks > 1")
    if multi_block_members.isEmpty():
        return components
    with_roots = multi_block_members.join(components, "key", "left").withColumn(
        "root", F.coalesce("root", "key")
    )
    pivot_roots = stored(
        with_roots.filter(is_pivot).groupBy("pivot").agg(F.min("root").alias("home"))
    )
    unconnected = stored(
        with_roots.join(pivot_roots, "pivot")
        .filter("root != home")
        .drop("root", "home")
    )
    if unconnected.isEmpty():
        return components
    counts = _block_counts(unconnected, "n_outer")
    is_sparse = F.col("n_outer") > MAX_OUTER_BLOCKS
    refined_blocks = _refine_blocks(
        with_roots.join(counts.filter(is_sparse), "pivot"), sets, percent
    )
    if refined_blocks is None:
        cross_blocks = _build_comparison_blocks(
            unconnected, multi_block_members, counts
        )
    else:
        cross_blocks = _build_comparison_blocks(
            unconnected, multi_block_members, counts.filter(~is_sparse)
        ).union(refined_blocks)
    return connected_components(components.union(_compare(cross_blocks, sets, percent)))


def _build_comparison_blocks(
    unconnected: DataFrame, members: DataFrame, counts: DataFrame
) -> DataFrame:
    """For the pivots in ``counts``, build blocks that pair each unconnected member with its whole neighbourhood."""

    def replicate(side: DataFrame, outer: Column, inner: Column) -> DataFrame:
        rows = (
            side.join(counts, "pivot")
            .withColumn("outer", F.explode(outer))
            .withColumn("inner", F.explode(inner))
        )
        return rows.select(
            "key",
            "pivot",
            (F.col("outer") * F.col("n_blocks") + F.col("inner")).alias("block"),
        )

    outer_rows = replicate(
        unconnected, F.array(_assigned_block("n_outer")), _all_blocks("n_blocks")
    )
    return outer_rows.union(
        replicate(members, _all_blocks("n_outer"), F.array(_assigned_block("n_blocks")))
    ).distinct()


def _refine_blocks(
    sparse_members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame | None:
    """Build blocks that cover all missing links among ``sparse_members``.

    Return None if ``_build_comparison_blocks`` would cost no more.
    """
    if not (baseline_cost := sparse_members.agg(2 * F.sum("n_outer")).first()[0]):
        return None
    member_sets = sets.join(
        sparse_members.select("key", "root").distinct(), "key"
    ).withColumn("load", _set_cost() / BLOCK_SHINGLES)
    members = stored(path_buckets(stored(member_sets), percent))
    if (members.agg(F.sum(tiles_per_member())).first()[0] or 0) >= baseline_cost:
        return None
    return assign_tiles(members).toDF("key", "pivot", "block")


def _block_counts(members: DataFrame, name: str) -> DataFrame:
    """Compute how many blocks each pivot needs to bound the number of sets and shingles per block."""
    return stored(
        members.groupBy("pivot").agg(
            F.ceil(F.sum(_set_cost()) / BLOCK_SHINGLES).alias(name)
        )
    )


def _set_cost() -> Column:
    return F.least(
        F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_SETS)),
        F.lit(BLOCK_SHINGLES // 2),
    )


def _assigned_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("key", "pivot"), F.col(n_blocks_col))


def _all_blocks(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)


def _compare(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the spanning forest edges of each block, given rows of ``key``, ``pivot`` and ``block``."""

    def build_spanning_forest(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by("key")
        roots = _component_roots(
            _build_adjacency_matrix(sorted_block["shingles"].combine_chunks(), percent)
        )
        child_idx = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "key": sorted_block["key"].take(child_idx),
                "root": sorted_block["key"].take(roots[child_idx]),
            }
        )

    with_shingles = blocks.join(sets.select("key", "shingles"), "key")
    return with_shingles.groupBy("pivot", "block").applyInArrow(
        build_spanning_forest, "key string, root string"
    )


def _build_adjacency_matrix(sets: pa.ListArray, percent: int) -> np.ndarray:
    """Flag pairs of sets that meet the Jaccard threshold by multiplying the incidence matrix by its transpose."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    set_idx = np.repeat(np.arange(len(sets)), sizes)
    shingles = pc.dictionary_encode(sets.flatten()).indices.to_numpy()
    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles][is_shared[shingles]]
    set_idx = set_idx[is_shared[shingles]]
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = is_shared.sum()
    for start in range(0, n_columns, MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[set_idx[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return 100 * intersection_sizes >= percent * (
        sizes[:, None] + sizes - intersection_sizes
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of a symmetric adjacency matrix, return the smallest row index in its component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = np.array([start] if roots[start] < 0 else [], np.intp)
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
