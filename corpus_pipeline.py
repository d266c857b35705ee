"""Five-stage pipeline from raw documents to a training mix. Each stage consumes the previous stage's full output.

Every stage takes ``(spark, docs, folder)``, where ``folder`` contains the tables. All but the last preserve the
columns of ``docs``; the last duplicates rows and numbers the copies. Empty tables pass through. See each
operator's docstring for how it handles nulls, ties and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.columns import column
from hashmark.llm.decontamination import drop_contaminated
from hashmark.llm.frames import has_word, temp_column_name
from hashmark.llm.jaccard_join import MIN_JACCARD_PERCENT, drop_near_duplicates
from hashmark.llm.jobs import planned_mix, read_table
from hashmark.llm.language import fit_language_models, keep_identified
from hashmark.llm.line_chunks import remove_repeated_chunks
from hashmark.llm.mixing import explode_copies
from hashmark.session import materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Fit language models on the corpus and drop texts that are null, have no letters or match no language.

    If no text has a ``lang`` label to train on, only null texts and texts without letters are dropped.
    """
    return keep_identified(docs, fit_language_models(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate chunks of lines, update ``n_chars``, and drop documents that lose all their words.

    Duplicates and near duplicates keep the text shared with the original, so the next stage can detect and drop them.
    """
    n_removed_col = temp_column_name()
    cleaned = remove_repeated_chunks(
        docs, n_removed_col, spare_from_percent=MIN_JACCARD_PERCENT
    )
    is_unchanged = F.col(n_removed_col) == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return (
        cleaned.filter(is_unchanged | has_word(F.col("text")))
        .withColumn("n_chars", n_chars)
        .drop(n_removed_col)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80 percent Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample or downsample each source to its target; ``copy_no`` distinguishes copies of a document."""
    passthrough_cols = [
        column(name) for name in docs.columns if name.lower() != "copy_no"
    ]
    return explode_copies(planned_mix(docs)).select(*passthrough_cols, "copy_no")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
