"""Deduplicate chunks of lines across the corpus using content-defined chunking. Runs entirely in the JVM.

A rolling hash over each pair of consecutive non-blank lines is used only to choose chunk boundaries: at its local
minima, and wherever its corpus frequency changes, which marks the start or end of a repeated block. Neither depends
on line numbers, so a block is chunked the same way regardless of its position in a document. A boundary line belongs
to both adjacent chunks, so every chunk has at least two lines. Only whole chunks that match byte for byte are
removed.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.frames import WORD_PATTERN, join_lookup, once, text_key
from hashmark.operators.joins import broadcast_if_small
from hashmark.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5


def rolling_windows(text: Column) -> Column:
    """Return the ``first`` and ``last`` line numbers and the ``hash`` of each pair of consecutive non-blank lines."""

    def build_windows(lines: Column) -> Column:
        def build_window(line: Column, i: Column) -> Column:
            next_line = F.get(lines, i + 1)
            rolling_hash = (
                F.shiftleft(line["hash"], 1)
                .bitwiseXOR(next_line["hash"])
                .bitwiseXOR(next_line["no"] - line["no"])
            )
            return F.struct(
                line["no"].alias("first"),
                next_line["no"].alias("last"),
                rolling_hash.alias("hash"),
            )

        return F.filter(
            F.transform(lines, build_window), lambda window: window["last"].isNotNull()
        )

    def hash_line(line: Column, line_no: Column) -> Column:
        is_non_blank = F.btrim(line, F.lit(WHITE_SPACE)) != ""
        return F.when(
            is_non_blank, F.struct(line_no.alias("no"), _line_hash(line).alias("hash"))
        )

    return once(
        F.array_compact(F.transform(F.split(text, "\n"), hash_line)), build_windows
    )


def find_candidate_chunks(docs: DataFrame) -> DataFrame:
    """Find chunks whose rolling hashes occur more than once, since only these can be duplicates.

    Each row has the document's ``doc_id``, ``key`` and text ``length``, the chunk's ``first`` and ``last`` line
    numbers, and its text as ``passage``. Only hashes are aggregated across the full corpus.
    """
    texts = docs.select("doc_id", _document_key().alias("key"), "text")
    windows = texts.select(
        "key", F.inline_outer(rolling_windows(F.col("text")))
    ).dropna()
    duplicate_hashes = windows.groupBy("hash").count().filter("count > 1")
    sorted_windows = F.sort_array(
        F.collect_set(F.struct("first", "last", "hash", "count"))
    )
    doc_windows = (
        windows.join(broadcast_if_small(duplicate_hashes), "hash")
        .groupBy("key")
        .agg(sorted_windows.alias("windows"))
    )
    spans = broadcast_if_small(
        doc_windows.select("key", _chunk_spans(F.col("windows")).alias("spans"))
    )

    def extract_chunks(lines: Column) -> Column:
        get_passage = lambda span: F.array_join(
            F.slice(lines, span["first"] + 1, span["last"] - span["first"] + 1), "\n"
        )
        return F.transform(
            "spans", lambda span: span.withField("passage", get_passage(span))
        )

    candidate_docs = texts.join(spans, "key").withColumn(
        "length", F.octet_length("text")
    )
    return candidate_docs.select(
        "doc_id",
        "key",
        "length",
        F.inline_outer(once(F.split("text", "\n"), extract_chunks)),
    )


def find_duplicate_chunks(docs: DataFrame) -> DataFrame:
    """Find duplicates of earlier, non-overlapping chunks, with the key and length of their ``source`` document."""

    def sort_key(line_col: str) -> Column:
        return F.struct(
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            "key",
            "length",
            F.col(line_col).alias("line"),
        )

    chunks = stored(find_candidate_chunks(docs))
    originals = stored(
        chunks.groupBy("passage").agg(F.min(sort_key("last")).alias("original"))
    )
    duplicates = chunks.join(originals, "passage").filter(
        sort_key("first") > F.col("original")
    )
    return duplicates.selectExpr(
        "key",
        "length",
        "first",
        "last",
        "original.key source",
        "original.length source_length",
    )


def remove_repeated_chunks(
    docs: DataFrame,
    count_as: str = "n_chunks_removed",
    spare_from_percent: int | None = None,
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence.

    Occurrences are ordered by ``doc_id`` (nulls last, ties broken by text digest), then by position in the document.
    Overlapping chunks are not duplicates of each other. The ``count_as`` column holds the number of chunks removed.
    Every row is returned, with empty text if all its lines were removed. Null, empty and single-line texts are
    unchanged. Rows with the same ``doc_id`` and text count as one document and get the same result. Empty input
    returns an empty DataFrame.

    Removing chunks from a near-duplicate leaves a fragment that no longer matches its original. If near-duplicate
    removal runs later, pass its similarity threshold as ``spare_from_percent``: a chunk is then kept if its document
    is at least that similar to the source document, both in length and in lowercased five-word shingles.
    """
    duplicates = find_duplicate_chunks(docs)
    if spare_from_percent is not None:
        duplicates = stored(duplicates)
        duplicates = duplicates.join(
            _find_near_duplicate_pairs(docs, duplicates, spare_from_percent),
            ["key", "source"],
            "left_anti",
        )
    spans = F.collect_set(F.sequence("first", "last"))
    removals = duplicates.groupBy("key").agg(
        F.array_distinct(F.flatten(spans)).alias("gone"), F.size(spans).alias("n")
    )

    def apply_removal(removal: Column) -> dict[str, Column]:
        remaining_lines = once(
            F.split("text", "\n"),
            lambda lines: _remove_at_indices(lines, removal["gone"]),
        )
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(
                F.array_join(remaining_lines, "\n")
            ),
            count_as: F.coalesce(removal["n"], F.lit(0)).cast("bigint"),
        }

    return join_lookup(
        docs, _document_key(), broadcast_if_small(removals), apply_removal
    )


def _chunk_spans(windows: Column) -> Column:
    """Split a document's sorted duplicate windows into chunks, returning their ``first`` and ``last`` line numbers."""

    def extends_run(i: Column) -> Column:
        prev = F.get(windows, i - 1)
        current = F.get(windows, i)
        return F.coalesce(
            (prev["last"] == current["first"]) & (prev["count"] == current["count"]),
            F.lit(False),
        )

    def is_chunk_start(i: Column) -> Column:
        next_hash = F.when(extends_run(i + 1), F.get(windows, i + 1)["hash"])
        return ~extends_run(i) | _is_local_minimum(
            F.get(windows, i - 1)["hash"], windows[i]["hash"], next_hash
        )

    def build_spans(starts: Column) -> Column:
        last_line = lambda i: windows[
            F.coalesce(F.get(starts, i + 1), F.size(windows)) - 1
        ]["last"].alias("last")
        return F.transform(
            starts,
            lambda start, i: F.struct(
                windows[start]["first"].alias("first"), last_line(i)
            ),
        )

    return once(F.filter(_array_indices(windows), is_chunk_start), build_spans)


def _is_local_minimum(
    prev_hash: Column, current_hash: Column, next_hash: Column
) -> Column:
    return current_hash <= F.least(prev_hash, next_hash)


def _find_near_duplicate_pairs(
    docs: DataFrame, duplicates: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the (``key``, ``source``) document pairs in ``duplicates`` that meet the similarity threshold."""
    lengths = F.col("length").cast("bigint"), F.col("source_length")
    candidates = duplicates.filter("key != source").filter(
        100 * F.least(*lengths) >= threshold_pct * F.greatest(*lengths)
    )
    pairs = stored(candidates.select("key", "source").distinct())
    is_exact = F.substring_index("key", ":", -1) == F.substring_index("source", ":", -1)
    candidate_keys = (
        pairs.filter(~is_exact)
        .select(F.explode(F.array("key", "source")).alias("key"))
        .distinct()
    )

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.array_distinct(
            F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, SHINGLE_WORDS))
            )
        )

    texts = docs.select(_document_key().alias("key"), "text").join(
        broadcast_if_small(candidate_keys), "key", "left_semi"
    )
    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        F.lit(0),
    )
    shingle_sets = stored(
        texts.distinct().select("key", once(words, hash_shingles).alias("own"))
    )
    joined = (
        pairs.filter(~is_exact)
        .join(shingle_sets, "key")
        .join(shingle_sets.toDF("source", "other"), "source")
    )
    n_common = F.size(F.array_intersect("own", "other"))
    n_total = F.size("own") + F.size("other")
    similar_pairs = joined.filter(
        (100 + threshold_pct) * n_common.cast("bigint")
        >= threshold_pct * n_total.cast("bigint")
    )
    return pairs.filter(is_exact).union(similar_pairs.select("key", "source"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def _array_indices(values: Column) -> Column:
    return F.sequence(F.lit(0), F.size(values) - 1)


def _remove_at_indices(values: Column, indices: Column) -> Column:
    return F.transform(
        F.array_except(_array_indices(values), indices), lambda i: values[i]
    )


def _document_key() -> Column:
    return F.concat_ws(":", F.col("doc_id").cast("string"), text_key(F.col("text")))
