"""Count greedy longest-match word pieces in linear time, without materializing the pieces.

The vocabulary is stored as a trie. On a mismatch, a failure link gives the number of pieces completed so
far and the node at which matching resumes, so no byte is read twice (Song et al., "Fast WordPiece
Tokenization", 2021). Word-initial pieces have a leading space.
"""

import base64
from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import SLICE_BYTES, apply_text_udf, to_struct_array
from hashmark.llm.frames import derive_columns
from hashmark.llm.words import Words

ROOT, NOWHERE = 0, -1
UNKNOWN = 0
MAX_VOCABULARY_BYTES = 4 << 20
WORD_CACHE_SIZE = 1 << 17
MAX_CACHED_WORD_BYTES = 32

# Trie edges keyed by ``node << 8 | byte``, each node's failure link, and the number of pieces popped on that link.
Automaton = tuple[dict[int, int], list[int], list[int]]


def read_vocabulary(path: str) -> list[bytes]:
    """Read the pieces from a ``.tiktoken`` rank file, a SentencePiece ``.model`` or a WordPiece ``.txt``."""
    file = Path(path)
    if file.suffix == ".tiktoken":
        return [
            base64.b64decode(line.split()[0])
            for line in file.read_bytes().splitlines()
            if line
        ]
    if file.suffix == ".txt":
        lines = file.read_bytes().split()
        return [line[2:] if line.startswith(b"##") else b" " + line for line in lines]
    if file.suffix == ".model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = {i: model.id_to_piece(i) for i in range(len(model))}
        return [
            (
                bytes([int(piece[1:-1], 16)])
                if model.is_byte(i)
                else piece.replace("▁", " ").encode()
            )
            for i, piece in pieces.items()
            if not (model.is_control(i) or model.is_unknown(i))
        ]
    raise ValueError(f"Cannot tell the vocabulary format of {path}")


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    edges, children, is_terminal = {}, [[]], [False]
    for piece in filter(None, pieces):
        node = ROOT
        for byte in piece:
            if node << 8 | byte not in edges:
                edges[node << 8 | byte] = len(children)
                children[node].append((byte, len(children)))
                children.append([])
                is_terminal.append(False)
            node = edges[node << 8 | byte]
        is_terminal[node] = True

    failure_links = [NOWHERE] * len(children)
    failure_pops = [0] * len(children)
    queue = deque([ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent]:
            queue.append(node)
            if is_terminal[node]:
                failure_links[node], failure_pops[node] = ROOT, 1
                continue
            target = failure_links[parent]
            n_popped = failure_pops[parent]
            while target != NOWHERE and target << 8 | byte not in edges:
                target, n_popped = (
                    failure_links[target],
                    n_popped + failure_pops[target],
                )
            if target != NOWHERE:
                failure_links[node], failure_pops[node] = (
                    edges[target << 8 | byte],
                    n_popped,
                )
    return edges, failure_links, failure_pops


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """Return the number of pieces in ``word``, or ``UNKNOWN`` if some part of it matches no piece."""
    edges, failure_links, failure_pops = automaton
    node, total = ROOT, 0
    for byte in b" " + word:
        while (next_node := edges.get(node << 8 | byte)) is None:
            total = total + failure_pops[node]
            node = failure_links[node]
            if node == NOWHERE:
                return UNKNOWN
        node = next_node
    while node > ROOT:
        total = total + failure_pops[node]
        node = failure_links[node]
    return total if node == ROOT else UNKNOWN


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown_words``, computed over each full ``text``.

    Words are split on ASCII whitespace and may have any length. A word that cannot be greedily tokenized into
    ``pieces`` is one unknown token. Null and blank texts have zero counts. Each row is counted independently, including
    duplicates. Empty input returns an empty DataFrame. The vocabulary is broadcast and must not exceed 4 MB.
    """
    pieces = list(pieces)
    if sum(map(len, pieces)) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"The vocabulary has more than {MAX_VOCABULARY_BYTES} bytes")
    automaton_bc = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))
    task_cache = {}

    def count_batch(texts: pa.Array) -> pa.Array:
        automaton = automaton_bc.value
        count_pieces_cached = task_cache.setdefault(
            "pieces",
            lru_cache(WORD_CACHE_SIZE)(lambda word: count_pieces(automaton, word)),
        )
        words = Words.of(texts)
        encoded = pc.dictionary_encode(words.strings().cast(pa.binary()))
        pieces_per_entry = [
            (
                count_pieces_cached(word)
                if len(word) <= MAX_CACHED_WORD_BYTES
                else count_pieces(automaton, word)
            )
            for word in encoded.dictionary.to_pylist()
        ]
        n_pieces = np.array(pieces_per_entry, np.int64)[encoded.indices.to_numpy()]
        text_ids = words.owners()
        sum_by_text = lambda values: np.bincount(text_ids, values, len(texts)).astype(
            np.int64
        )
        return to_struct_array(
            n_words=words.counts,
            n_tokens=sum_by_text(np.maximum(n_pieces, 1)),
            n_unknown_words=sum_by_text(n_pieces == UNKNOWN),
        )

    column_names = ("n_words", "n_tokens", "n_unknown_words")
    result_type = ", ".join(f"{name} bigint" for name in column_names)
    counts_col = apply_text_udf(
        count_batch, result_type, F.col("text"), 4 * SLICE_BYTES
    )
    return derive_columns(
        docs, counts_col, lambda counts: {name: counts[name] for name in column_names}
    )
