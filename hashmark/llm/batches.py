"""Helpers for running vectorized text functions on executors in bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import to_ddl

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024


def slice_batch(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Split a batch at row boundaries to limit memory use. A text over ``max_bytes`` gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(int(byte_limit_stop), start + 1), start + max_rows)
        yield texts[start:stop]
        start = stop


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to slices of a text column as an Arrow UDF."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(batch_slice) for batch_slice in slice_batch(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(text)


def aggregate_text_counts(
    docs: DataFrame,
    count_fn: Callable[[pa.Array], pa.Table],
    key_schema: Mapping[str, str],
    group: Column | None = None,
    text: Column | None = None,
) -> DataFrame:
    """Apply ``count_fn`` to arrays of document texts and sum the counts by ``group`` and key.

    ``count_fn`` returns the ``key_schema`` columns and a count ``n``. Counts are pre-aggregated per batch in
    Python and per task before the shuffle, so a hot key or large group shuffles only one row per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_name in pc.unique(batch["group"]):
                texts = batch["text"].filter(pc.equal(batch["group"], group_name))
                slice_counts = pa.concat_tables(map(count_fn, slice_batch(texts)))
                sums = slice_counts.group_by(
                    list(key_schema), use_threads=False
                ).aggregate([("n", "sum")])
                columns = [
                    pa.repeat(group_name, len(sums)),
                    *(sums[key] for key in key_schema),
                    sums["n_sum"],
                ]
                yield from pa.table(columns, ["group", *key_schema, "n"]).to_batches()

    texts = docs.select(
        (F.lit("") if group is None else group.cast("string")).alias("group"),
        (F.col("text") if text is None else text).alias("text"),
    )
    counts = texts.dropna().mapInArrow(
        count_partition, to_ddl({"group": "string", **key_schema, "n": "bigint"})
    )
    return counts.groupBy("group", *key_schema).agg(F.sum("n").alias("n"))


def value_counts(values: pa.Array | np.ndarray, name: str) -> pa.Table:
    """Return a table with the distinct ``values`` in column ``name`` and their counts in ``n``."""
    return pa.table(pc.value_counts(values).flatten(), [name, "n"])


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
