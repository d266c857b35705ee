"""Jobs that run the corpus operators with production settings on a directory of ``<name>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Every job
reads full tables and untruncated texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm import (
    importance,
    language,
    mixing,
    quality_rules,
    spelling,
    token_counts,
    url_filter,
    whitening,
)
from hashmark.llm.decontamination import find_contamination
from hashmark.llm.embedding_dedup import find_near_duplicate_vectors
from hashmark.llm.jaccard_join import near_duplicate_groups
from hashmark.llm.line_chunks import remove_repeated_chunks
from hashmark.llm.url_filter import Rule
from hashmark.llm.vectors import is_finite_vector
from hashmark.session import stored
from hashmark.sources.filesystem import escape_glob

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPETITION = 2.0
GRID_STEPS = 256
WHITENED_COMPONENTS = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an 80% Jaccard similarity threshold."""
    components = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def document_token_counts(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Count tokens per document using the vocabulary at ``vocab_path``, by default a file in ``TOKENIZER_DIR``."""
    vocab = token_counts.read_vocabulary(
        vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocab)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown_words")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and marking the rest ``held_out`` for evaluation.

    Documents with a null ID are never held out.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    models = language.fit_language_models(docs.filter(~held_out))
    predictions = language.identify_languages(docs, models)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample documents by their similarity to those labelled high quality.

    The sampling fraction equals the fraction of positive labels. Without labels, every document with a word is kept.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_high_quality = F.col("quality") == 1
    fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()[0]
    log_ratios = importance.fit_log_ratios(
        docs, importance.sample_target_documents(docs, labels.filter(is_high_quality))
    )
    return importance.resample(docs, log_ratios, fraction).select(
        "doc_id", "log_weight", "sampling_key", "kept"
    )


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that already appeared in the same document or an earlier one."""
    deduplicated = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_chunks_removed")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality counts, distances from the corpus's language profiles, and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_rules.evaluate_quality(
        docs, quality_rules.fit_language_profiles(docs)
    )
    return scored.select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        "base_failed",
        "kept",
        *quality_rules.DISTANCE_COLUMNS,
    )


def page_url_decisions(
    spark: SparkSession, data_dir: str, url_labels: DataFrame | None = None
) -> DataFrame:
    """Classify each page using ``URL_RULES`` or a tree model trained on ``url_labels`` (url, unwanted).

    If ``url_labels`` is omitted, labels are derived from spam terms in the pages' hostnames.
    """
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.fit_url_model(
        url_filter.label_by_terms(pages) if url_labels is None else url_labels
    )
    return url_filter.classify_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "risk"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def planned_mix(docs: DataFrame) -> DataFrame:
    """Run ``plan_mix`` with the production weights, budget and repetition cap."""
    return mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_REPETITION,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, with its source's target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = planned_mix(read_table(spark, data_dir, "documents"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each finite embedding along the top four components, returning one row per component with fit metrics.

    Values are first quantized to ``floor(256 * value)``. The model is fitted on the ``n`` distinct quantized
    vectors, so heavily duplicated embeddings do not skew the components.
    """
    finite = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    dimension = finite.agg(F.max(F.size("embedding"))).first()[0] or 0
    quantized = F.transform(
        "embedding", lambda x: F.floor(GRID_STEPS * x.cast("double"))
    )
    padding = F.array_repeat(F.lit(0), dimension - F.size("embedding"))
    vectors = finite.select("vec_id", F.concat(quantized, padding).alias("steps"))
    distinct_vectors = stored(vectors.select("steps").distinct())
    model = whitening.fit_whitening(distinct_vectors, WHITENED_COMPONENTS, "steps")
    deviation = whitening.exact_deviation(distinct_vectors, "steps")
    whitened = whitening.whiten(vectors, model, "steps").select(
        "vec_id", "whitened", deviation.alias("deviation")
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each frequent word of six or more letters to its much more frequent canonical spelling."""
    occurrences = spelling.word_occurrences(read_table(spark, data_dir, "documents"))
    return spelling.group_variants(spelling.count_words(occurrences))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.95, returning each one's link count, component and ``kept`` flag."""
    components = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    return components.select("vec_id", "n_links", "component_id", "kept")
