"""Identify a text's language by selecting the PPM model that encodes it in the fewest bits.

Each model is a tree of byte contexts. A byte is encoded in the longest context in which it was observed; each
longer context adds an escape cost (method C) and excludes the bytes it would have encoded. The models are
static, so a byte's code length depends only on the few preceding bytes, and each distinct n-gram is scored
once per batch.

All non-empty contexts for a byte end in the preceding byte, so the trees are partitioned into branches by that byte
and packed into shards of bounded size. Tasks load one shard at a time, and code lengths are summed across shards.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    to_list_array,
    apply_text_udf,
    to_struct_array,
    aggregate_text_counts,
    value_counts,
)
from hashmark.llm.frames import Outputs, derive_columns, derive_columns_by_shard, once
from hashmark.llm.words import join_text_bytes
from hashmark.session import stored

UNDETERMINED = "und"
SPACE_BYTE = ord(" ")
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE_BYTE for byte in range(256)
)
# Cap on the effective text length in the score, so long mixed-language texts still get low confidence.
SCORE_BYTES = 32
MAX_ORDER = 6
# About 50 MB of arrays.
MAX_SHARD_NODES = 2_000_000
# Rounding to this step makes sums order-independent, so identical models tie exactly regardless of sharding.
BIT_STEP = 2.0**-32
PREDICTION_TYPE = "struct<lang_pred: string, score: double, bits_per_byte: double>"

# Level ``k`` holds the ``k``-byte contexts: the sorted ``grams`` (a context and its next byte, packed into an
# integer) with their ``gram_bits``, and the sorted ``contexts`` with their ``escape_bits``.
ContextTree = Sequence[Mapping[str, np.ndarray]]
# Maps each language to the range of its branches stored in the shard.
ModelShard = Mapping[str, range]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language PPM models, split into the shards listed in ``shelves``.

    ``nodes`` has the columns ``group`` (language), ``gram``, ``level``, ``branch`` and ``n`` (count).
    """

    order: int
    nodes: DataFrame
    shelves: Sequence[ModelShard]

    @property
    def languages(self) -> list[str]:
        return sorted({language for shard in self.shelves for language in shard})

    def trees_on(self, shard: ModelShard) -> dict[str, ContextTree]:
        """Load a shard's context trees, which are only valid for n-grams in that shard's branches."""
        (first, first_range), (last, last_range) = min(shard.items()), max(
            shard.items()
        )
        group, branch = F.col("group"), F.col("branch")
        outside_shard = ((group == first) & (branch < first_range.start)) | (
            (group == last) & (branch >= last_range.stop)
        )
        nodes = self.nodes.filter(
            group.between(first, last) & (branch.isNull() | ~outside_shard)
        )
        node_table = nodes.toArrow().sort_by("gram")
        return {
            language: _build_context_tree(
                node_table.filter(pc.field("group") == language)
            )
            for language in shard
        }


def fit_language_models(
    docs: DataFrame, order: int = 3, max_nodes: int = MAX_SHARD_NODES
) -> LanguageModels:
    """Fit one PPM model per ``lang`` by counting contexts of up to ``order`` bytes.

    Rows with a null text or language are skipped, and duplicate rows are all counted. Counts are never pruned: a shard
    holds up to ``max_nodes`` nodes, or a single oversized branch, and each extra shard adds one pass when scoring.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
    max_order_counts = aggregate_text_counts(
        docs,
        lambda texts: value_counts(_extract_byte_ngrams(texts, order)[0], "gram"),
        {"gram": "bigint"},
        F.col("lang"),
        _valid_text(),
    )
    nodes = stored(
        max_order_counts.select("group", "n", _suffixes(order).alias("level", "gram"))
        .groupBy("group", "level", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("branch", F.when(F.col("level") > 0, F.shiftright("gram", 8) % 256))
    )
    branch_sizes = nodes.dropna().groupBy("group", "branch").count().collect()
    return LanguageModels(order, nodes, _pack_shards(sorted(branch_sizes), max_nodes))


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and the ``bits_per_byte`` of ``text`` under that model.

    The full text is scored after lowercasing and collapsing each run of ASCII non-letters to one space. The result
    is ``und`` with score 0 and null bits if the text is null or has no letters, or if no models were trained.
    Ties go to the language that sorts first. Rows, including duplicates, are scored independently on their text.
    Empty input returns an empty DataFrame.
    """
    return _with_prediction(docs, models, _prediction_columns)


def keep_identified(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.6,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows with a confident language prediction, and fill null ``lang`` values with it.

    A row is dropped if it is ``und``, scores below ``min_score``, or exceeds ``max_bits_per_byte``. If no models
    were trained, a warning is logged and only rows whose text is null or has no letters are dropped.
    """
    if not models.shelves:
        log.warning(
            "No text has a language to learn from, so none is rejected for its language"
        )
        return docs.filter(_scorable_text().isNotNull())

    def resolve_language(found: Column) -> dict[str, Column]:
        is_confident = (found["score"] >= min_score) & (
            found["bits_per_byte"] <= max_bits_per_byte
        )
        return {"lang": F.when(is_confident, F.coalesce("lang", found["lang_pred"]))}

    return _with_prediction(docs, models, resolve_language).filter(
        F.col("lang").isNotNull()
    )


def code_lengths(tree: ContextTree, ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
    bits = np.zeros(len(ngrams))
    unmatched = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = ngrams[unmatched] & _low_bytes_mask(depth + 1)
        is_seen, gram_bits = _lookup_sorted(
            level["grams"], level["gram_bits"], suffixes
        )
        _, escape_bits = _lookup_sorted(
            level["contexts"], level["escape_bits"], suffixes >> 8
        )
        bits[unmatched] += np.where(is_seen, gram_bits, escape_bits)
        unmatched = unmatched[~is_seen]
    bits[unmatched] += 8
    return bits


def _pack_shards(
    branch_sizes: Sequence[tuple[str, int, int]], max_nodes: int
) -> list[ModelShard]:
    """Pack sorted (language, branch, node count) entries into shards. Each language's ranges cover all 256 bytes."""
    shards, remaining_capacity = [], 0
    for language, branch, n_nodes in branch_sizes:
        start = 0
        if n_nodes > remaining_capacity:
            if shards and language in shards[-1]:
                shards[-1][language], start = (
                    range(shards[-1][language].start, branch),
                    branch,
                )
            shards.append({})
            remaining_capacity = max_nodes
        shards[-1].setdefault(language, range(start, 256))
        remaining_capacity -= n_nodes
    return shards


def _build_context_tree(nodes: pa.Table) -> list[dict[str, np.ndarray]]:
    depths, all_ngrams, all_counts = (
        nodes[name].to_numpy() for name in ("level", "gram", "n")
    )
    tree = []
    for depth in range(depths.max() + 1):
        ngrams = all_ngrams[depths == depth]
        counts = all_counts[depths == depth]
        contexts, context_indices, n_successors = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_indices, counts) + n_successors
        # PPM exclusion: after an escape, renormalize the shorter contexts over the bytes not seen in this one.
        excluded_mass = np.bincount(
            context_indices, np.exp2(-code_lengths(tree, ngrams))
        )
        remaining_mass = np.maximum(1 - excluded_mass, np.finfo(float).eps)
        tree.append(
            {
                "grams": ngrams,
                "gram_bits": np.log2(context_totals[context_indices] / counts),
                "contexts": contexts,
                "escape_bits": np.log2(context_totals * remaining_mass / n_successors),
            }
        )
    return tree


def _with_prediction(
    docs: DataFrame, models: LanguageModels, outputs: Outputs
) -> DataFrame:
    def sum_bits(acc: Column, partial: Column) -> Column:
        return partial.withField(
            "bits", F.zip_with(acc["bits"], partial["bits"], lambda x, y: x + y)
        )

    def predict(totals: Column) -> Column:
        bits, n_bytes = totals["bits"], totals["n_bytes"]
        weight = F.least(n_bytes, F.lit(SCORE_BYTES)) / n_bytes

        def build_prediction(min_bits: Column) -> Column:
            language = F.element_at(
                F.lit(models.languages), F.array_position(bits, min_bits).cast("int")
            )
            normalizer = F.aggregate(
                bits, F.lit(0.0), lambda acc, x: acc + F.pow(2, (min_bits - x) * weight)
            )
            return F.struct(language, 1 / normalizer, min_bits / n_bytes).cast(
                PREDICTION_TYPE
            )

        return F.when(totals.isNotNull(), once(F.array_min(bits), build_prediction))

    if not models.shelves:
        return derive_columns(docs, F.lit(None).cast(PREDICTION_TYPE), outputs)
    return derive_columns_by_shard(
        docs,
        models.shelves,
        lambda shard: _shard_code_lengths(models, shard),
        sum_bits,
        lambda totals: outputs(predict(totals)),
    )


def _shard_code_lengths(models: LanguageModels, shard: ModelShard) -> Column:
    """Compute each text's ``n_bytes`` and the per-language ``bits`` for the bytes covered by this shard."""
    order, languages = models.order, models.languages
    broadcast_trees = models.nodes.sparkSession.sparkContext.broadcast(
        models.trees_on(shard)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        ngrams, offsets = _extract_byte_ngrams(texts, order)
        encoded = pc.dictionary_encode(ngrams)
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        branches = (distinct >> 8) % 256
        bits = np.zeros((len(texts), len(languages)))
        for language_index, language in enumerate(shard, languages.index(min(shard))):
            in_shard = (branches >= shard[language].start) & (
                branches < shard[language].stop
            )
            gram_bits = np.zeros(len(distinct))
            gram_bits[in_shard] = (
                np.rint(
                    code_lengths(broadcast_trees.value[language], distinct[in_shard])
                    / BIT_STEP
                )
                * BIT_STEP
            )
            bits[:, language_index] = np.add.reduceat(gram_bits[indices], offsets[:-1])
        bits_per_text = to_list_array(np.full(len(texts), len(languages)), bits.ravel())
        return pc.if_else(
            texts.is_valid(),
            to_struct_array(n_bytes=np.diff(offsets), bits=bits_per_text),
            None,
        )

    return apply_text_udf(
        score_batch, "struct<n_bytes: bigint, bits: array<double>>", _scorable_text()
    )


def _prediction_columns(found: Column) -> dict[str, Column]:
    return {
        "lang_pred": F.coalesce(found["lang_pred"], F.lit(UNDETERMINED)),
        "score": F.coalesce(found["score"], F.lit(0.0)),
        "bits_per_byte": found["bits_per_byte"],
    }


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts' n-grams (each byte plus the preceding ``order`` bytes) and the text offsets.

    Each text ends with a space and is left-padded with zero bytes.
    """
    raw, raw_offsets = join_text_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(raw.translate(LETTERS_ONLY), np.uint8)
    is_repeated_space = np.append(
        False, (data[1:] == SPACE_BYTE) & (data[:-1] == SPACE_BYTE)
    )
    is_repeated_space[raw_offsets[:-1]] = False
    offsets = raw_offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), raw_offsets
    )
    padded = bytes(7) + data[~is_repeated_space].tobytes()
    ngrams = np.ndarray(offsets[-1], ">i8", padded, strides=1) & _low_bytes_mask(
        order + 1
    )
    for position in range(order):
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] &= _low_bytes_mask(
            position + 1
        )
    return ngrams, offsets


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted ``keys`` for ``queries``, returning a match mask and the values (0 if missing)."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    is_match = keys[indices] == queries
    return is_match, np.where(is_match, values[indices], 0.0)


def _suffixes(order: int) -> Column:
    """Explode ``gram`` into one row per tree level, holding the suffix for that level."""
    return F.posexplode(
        F.array(
            *(
                F.col("gram").bitwiseAND(_low_bytes_mask(level + 1))
                for level in range(order + 1)
            )
        )
    )


def _low_bytes_mask(n: int) -> int:
    return (1 << 8 * n) - 1


def _valid_text() -> Column:
    return F.make_valid_utf8("text")


def _scorable_text() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), _valid_text())
