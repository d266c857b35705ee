"""Find near-duplicate embeddings using a pivot-permutation index.

Similar vectors rank the pivots in nearly the same order (Tellez, Chavez and Navarro, "Succinct Nearest Neighbor
Search", 2011).

1. Deduplicate identical vectors and encode each distinct vector by its nearest pivots; see ``pivots``.
2. Add each vector to one posting list per pair of its first few pivots. Keying the lists by pivot pair keeps
   them short as the table grows.
3. Treat vectors in the same list as candidates if their permutations share enough pivots. This step shuffles
   only the permutations; embeddings are joined to the candidates afterwards to verify cosine similarity.

Tasks emit link counts and a spanning forest rather than pairs. Core members are never compared with each other,
so a dense cluster of any size takes linear time. Other long posting lists are split into tiles of bounded size
with no loss of recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import to_list_array, to_struct_array
from hashmark.llm.components import connected_components
from hashmark.llm.frames import join_lookup
from hashmark.llm.pivots import NO_CORE, Pivots, cosine_similarity_matrix
from hashmark.llm.vectors import as_matrix, is_finite_vector, apply_vector_udf
from hashmark.llm.words import expand_run_lengths
from hashmark.operators.joins import broadcast_if_small
from hashmark.session import stored

MIN_COSINE = 0.95
PIVOT_BITS = 14
MIN_PIVOTS = 256
# Cap the sample, and therefore the broadcast, at 64 MB of doubles.
MAX_SAMPLE_ENTRIES = 1 << 23
TILE_SIDE = 512
SCAN_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexConfig:
    """Settings for the permutation index.

    Each permutation has ``length`` pivots. A candidate pair must share two of the first ``listed`` pivots and
    ``min_shared`` pivots overall.

    The defaults give at least 97% recall on random pairs with a cosine similarity of exactly 0.95, and higher recall
    on closer pairs. For a lower threshold, increase ``listed`` and decrease ``min_shared``.
    """

    length: int = 24
    listed: int = 7
    min_shared: int = 10


def find_near_duplicate_vectors(
    rows: DataFrame, min_cosine: float = MIN_COSINE, shape: IndexConfig = IndexConfig()
) -> DataFrame:
    """Group near-duplicate embeddings, adding ``n_links``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the smallest ``vec_id`` in the connected component, and ``kept`` is true for rows with that id.

    Two rows are linked if the index pairs them and their ``embedding`` cosine similarity is at least ``min_cosine``.
    Every row is indexed; only the pivots come from a sample of at most 16,384 vectors. Results are deterministic.

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked. Shorter vectors
    are zero-padded. Linking depends on vectors, not ids: duplicate rows link to each other and get the same result,
    and rows with a null id are linked normally but never supply the component id. Empty input gives empty output.
    """
    if not (0 < min_cosine < 1 and 2 <= shape.listed <= shape.length < 256):
        raise ValueError(
            "The cosine must lie between 0 and 1, and from 2 to all of under 256 pivots be listed"
        )

    def build_outputs(group: Column) -> dict[str, Column]:
        component_id = F.coalesce(group["component_id"], F.col("vec_id"))
        return {
            "n_links": F.coalesce(group["n_links"], F.lit(0)),
            "component_id": component_id,
            "kept": F.col("vec_id").eqNullSafe(component_id),
        }

    index = build_permutation_index(rows, min_cosine, shape.length)
    groups = _assign_components(
        index, stored(_find_verified_edges(index, min_cosine, shape))
    )
    return join_lookup(rows, _vector_key(), broadcast_if_small(groups), build_outputs)


def build_permutation_index(
    rows: DataFrame, min_cosine: float = MIN_COSINE, length: int = IndexConfig.length
) -> DataFrame:
    """Materialize an index of each distinct, valid ``embedding`` with its ``pivots`` and ``core``.

    Each row also has a digest (``key``), a numeric id (``node``), the number of source rows (``copies``) and their
    smallest ``vec_id`` (``first_id``).
    """
    valid_rows = rows.select("vec_id", "embedding").filter(_is_valid_embedding())
    deduplicated = valid_rows.groupBy(
        _embedding_digest().alias("key"), "embedding"
    ).agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = stored(deduplicated.withColumn("node", F.monotonically_increasing_id()))
    n_distinct, dimension = distinct.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()

    # Scale the pivot count with the square root of the row count to keep posting list lengths stable.
    n_target_pivots = min(
        4 * math.isqrt(n_distinct), 1 << PIVOT_BITS, MAX_SAMPLE_ENTRIES // dimension
    )
    n_sampled = max(n_target_pivots, MIN_PIVOTS)
    sample_pool = distinct.filter(
        F.pmod(F.col("key.low"), F.lit(n_distinct + 1)) < 2 * n_sampled
    )
    sample = (
        sample_pool.orderBy("key")
        .limit(n_sampled)
        .select("embedding")
        .toArrow()[0]
        .combine_chunks()
    )
    pivots = Pivots.from_sample(as_matrix(sample, dimension), min_cosine)
    broadcast_pivots = rows.sparkSession.sparkContext.broadcast(vars(pivots))

    def encode(vectors: np.ndarray) -> pa.Array:
        permutations, cores = Pivots(**broadcast_pivots.value).describe(vectors, length)
        pivot_lists = to_list_array(
            np.full(len(vectors), length), permutations.astype(np.int16).ravel()
        )
        return to_struct_array(
            pivots=pivot_lists,
            core=pa.array(cores.astype(np.int32), mask=cores == NO_CORE),
        )

    encoded = apply_vector_udf(
        encode,
        "struct<pivots: array<smallint>, core: int>",
        F.col("embedding"),
        dimension,
        n_sampled,
    )
    return stored(
        distinct.withColumn("found", encoded).select(*distinct.columns, "found.*")
    )


def _is_valid_embedding() -> Column:
    return is_finite_vector(F.col("embedding")) & F.exists(
        "embedding", lambda x: x != 0
    )


def _embedding_digest() -> Column:
    return F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )


def _vector_key() -> Column:
    return F.when(_is_valid_embedding(), _embedding_digest())


def _build_posting_entries(index: DataFrame, prefix_length: int) -> DataFrame:
    """Return one row per vector and posting list ``tile``. The tile's low bits encode the list's pivot pair.

    Each tile pairs its ``is_left`` entries, which belong to no core, with its ``is_right`` entries. A short posting
    list is a single tile.
    """
    prefix = F.sort_array(F.slice("pivots", 1, prefix_length)).cast("array<bigint>")
    list_ids_sql = ", ".join(
        f"shiftleft(head[{i}], {PIVOT_BITS}) + head[{j}]"
        for i, j in combinations(range(prefix_length), 2)
    )
    vectors = index.select(
        "node", "pivots", F.isnull("core").alias("is_loose"), prefix.alias("head")
    )
    entries = vectors.withColumn("list", F.expr(f"explode(array({list_ids_sql}))"))

    count_slices = lambda n_entries: F.ceil(n_entries / TILE_SIDE)
    slice_counts = entries.groupBy("list").agg(
        count_slices(F.count_if("is_loose")).alias("n_left"),
        count_slices(F.count("*")).alias("n_right"),
    )
    with_counts = entries.join(
        broadcast_if_small(slice_counts.filter("n_right > 1")), "list", "left"
    )
    with_counts = with_counts.fillna(1, ["n_left", "n_right"]).filter("n_left > 0")
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    left = F.pmod(F.xxhash64("node"), n_left)
    right = F.pmod(F.xxhash64("node"), n_right)
    left_tiles = F.sequence(left * n_right, (left + 1) * n_right - 1)
    right_tiles = F.sequence(right, n_left * n_right - 1, n_right)
    tile_indices = F.when(
        F.col("is_loose") & (n_right > 1), F.array_union(left_tiles, right_tiles)
    ).otherwise(right_tiles)
    tile_idx = F.col("number")
    return with_counts.withColumn("number", F.explode(tile_indices)).select(
        (F.shiftleft(tile_idx, 2 * PIVOT_BITS) + F.col("list")).alias("tile"),
        "node",
        "pivots",
        "is_loose",
        (F.col("is_loose") & (tile_idx - tile_idx % n_right == left * n_right)).alias(
            "is_left"
        ),
        (tile_idx % n_right == right).alias("is_right"),
    )


def _find_verified_edges(
    index: DataFrame, min_cosine: float, shape: IndexConfig
) -> DataFrame:
    """Return one row per linked ``node`` and tile, with its linked row count (``n_links``) and ``root`` in that tile."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in _align_batches_to_tiles(batches):
            has_candidate = np.zeros(len(entries), bool)
            for left, right in _find_candidate_pairs(entries, shape):
                has_candidate[left] = has_candidate[right] = True
            yield entries.filter(has_candidate)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in _align_batches_to_tiles(batches):
            vectors = as_matrix(
                entries["embedding"],
                entries["embedding"].value_lengths().to_numpy().max(),
            )
            nodes = entries["node"].to_numpy()
            copies = entries["copies"].to_numpy()
            n_links = np.zeros(len(entries), np.int64)
            roots = np.arange(len(entries))
            for left, right in _find_candidate_pairs(entries, shape):
                is_link = _pair_cosine_similarities(vectors, left, right) >= min_cosine
                left, right = left[is_link], right[is_link]
                np.add.at(
                    n_links, np.append(left, right), copies[np.append(right, left)]
                )
                _union_components(roots, left, right)
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "n_links": n_links}
            ).filter(n_links > 0)

    partition_by_tile = lambda entries: entries.repartition(
        "tile"
    ).sortWithinPartitions("tile")
    postings = _build_posting_entries(index, shape.listed)
    candidates = partition_by_tile(postings).mapInArrow(
        filter_candidates, postings.schema
    )
    with_embeddings = candidates.join(
        index.select("node", "copies", "embedding"), "node"
    )
    return partition_by_tile(with_embeddings).mapInArrow(
        verify_candidates, "node bigint, root bigint, n_links bigint"
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` so that no tile spans a batch boundary."""
    pending = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*pending, batch])
        tiles = entries["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        pending = [entries[last_tile_start:]]
        if last_tile_start:
            yield entries[:last_tile_start]
    yield from pending


def _find_candidate_pairs(
    entries: pa.RecordBatch, shape: IndexConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows that share a tile and enough pivots, only for their first common posting list."""
    tiles, nodes, has_no_core = (
        entries[name].to_numpy(False) for name in ("tile", "node", "is_loose")
    )
    left_rows, right_rows = (
        np.flatnonzero(entries[name].to_numpy(False))
        for name in ("is_left", "is_right")
    )
    pivots = entries["pivots"].flatten().to_numpy().reshape(len(entries), shape.length)
    tile_starts, tile_ends = (
        np.searchsorted(tiles[right_rows], tiles, side) for side in ("left", "right")
    )
    n_pivots = int(pivots.max()) + 1
    higher_pivots = tiles % (1 << PIVOT_BITS)
    for start in range(0, len(left_rows), SCAN_BATCH_SIZE):
        probe_rows = left_rows[start : start + SCAN_BATCH_SIZE]
        ranks = np.full((len(probe_rows), n_pivots), shape.length, np.uint8)
        np.put_along_axis(ranks, pivots[probe_rows], np.arange(shape.length), axis=1)
        probe_idx, offsets = expand_run_lengths((tile_ends - tile_starts)[probe_rows])
        right = right_rows[tile_starts[probe_rows][probe_idx] + offsets]

        is_in_order = ~has_no_core[right] | (
            nodes[probe_rows][probe_idx] < nodes[right]
        )
        probe_idx = probe_idx[is_in_order]
        right = right[is_in_order]
        prefix = pivots[right, : shape.listed]
        is_first_list = (
            (ranks[probe_idx[:, None], prefix] < shape.listed)
            & (prefix <= higher_pivots[right, None])
        ).sum(axis=1) == 2
        probe_idx = probe_idx[is_first_list]
        right = right[is_first_list]
        is_candidate = (ranks[probe_idx[:, None], pivots[right]] < shape.length).sum(
            axis=1
        ) >= shape.min_shared
        yield probe_rows[probe_idx[is_candidate]], right[is_candidate]


def _pair_cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    (rows, row_idx), (columns, column_idx) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    return cosine_similarity_matrix(vectors[rows], vectors[columns])[
        row_idx, column_idx
    ]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update ``roots`` in place so that both endpoints of every edge have the same root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _assign_components(index: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each linked ``key``, including links within its core."""
    vectors = index.drop("embedding", "pivots")
    core_members = vectors.dropna(subset="core")
    cores = core_members.groupBy("core").agg(
        F.sum("copies").alias("n_core"), F.min("node").alias("hub")
    )
    verified_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_verified"))
    n_links = F.coalesce("n_core", "copies") - 1 + F.coalesce("n_verified", F.lit(0))
    # Safe to broadcast: there is at most one core per pivot.
    with_counts = vectors.join(F.broadcast(cores), "core", "left").join(
        verified_counts, "node", "left"
    )
    linked = stored(with_counts.withColumn("n_links", n_links).filter("n_links > 0"))

    edges = links.select("node", "root").union(linked.select("node", "hub").dropna())
    components = connected_components(edges).withColumnRenamed("key", "node")
    with_roots = stored(
        linked.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_ids = stored(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return with_roots.join(component_ids, "root").select(
        "key", "n_links", "component_id"
    )
