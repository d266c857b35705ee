"""Allow or block URLs using rules, falling back to gradient-boosted trees on lexical features.

Features, rules and trees are all SQL expressions, so classifying a table takes a single scan in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.frames import derive_columns, join_lookup, once
from hashmark.models.pipeline import SAVED_NODE_SCHEMA
from hashmark.session import checkpoint_df, new_scratch_path
from hashmark.sources.filesystem import escape_glob

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Hostname tokens that indicate gambling, adult, pharmacy and advertising sites.
SPAM_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
# Smoothing pseudocount: each suffix gets this many extra URLs, half of them unwanted.
SUFFIX_PRIOR = 20


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` verdict for a host (including its subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The ensemble's margin as SQL over the ``{features}`` array, and a bounded table of suffix statistics."""

    margin_sql: str
    suffixes: DataFrame


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, UPPER_CASE, UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text in bits per character."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, character: Column) -> Column:
            probability = 1 - F.length(F.replace(value, character)) / F.length(value)
            return acc - probability * F.log2(probability)

        return F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add_term)

    return once(
        text, lambda value: F.when(value == "", 0.0).otherwise(compute_entropy(value))
    )


def label_by_terms(pages: DataFrame, terms: Sequence[str] = SPAM_TERMS) -> DataFrame:
    """Label each ``url`` as ``unwanted`` if any token of its host is in ``terms``.

    These are weak labels for a crawl without manual ones. The tokens are not used as features, so the
    trees learn the general lexical patterns of such URLs.
    """
    host_tokens = F.split(url_host(F.col("url")), "[^a-z]+")
    return pages.select(
        "url", F.arrays_overlap(host_tokens, F.lit(list(terms))).alias("unwanted")
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_per_label: int = 10_000,
    n_trees: int = 20,
    max_depth: int = 3,
    seed: int = 0,
) -> UrlModel:
    """Fit gradient-boosted trees on ``url`` and the boolean label ``unwanted``.

    Training samples at most ``max_per_label`` distinct URLs per label, taking those with the lowest hashes.
    Rows with nulls are dropped. With a single label, the model always predicts it; with no rows, it flags nothing.
    """
    examples = labelled_df.select("url", "unwanted").dropna().distinct()
    hash_sample = lambda df: df.orderBy(F.xxhash64(F.lit(seed), "url"), "url").limit(
        max_per_label
    )
    sample = checkpoint_df(
        hash_sample(examples.filter("unwanted")).union(
            hash_sample(examples.filter("NOT unwanted"))
        )
    )
    suffix_stats = F.broadcast(
        sample.groupBy(_suffix(url_host(F.col("url"))).alias("key")).agg(
            F.count("*").alias("n_urls"), F.count_if("unwanted").alias("n_unwanted")
        )
    )
    labels = [row.unwanted for row in sample.select("unwanted").distinct().collect()]
    if len(labels) < 2:
        return UrlModel("10D" if labels == [True] else "-10D", suffix_stats)

    features_df = _with_features(sample, suffix_stats, "features")
    feature_cols = [
        f"feature_{i}" for i in range(len(_features(F.col("url"), F.col("suffix"))))
    ]
    train_df = features_df.select(
        F.col("unwanted").cast("double").alias("label"),
        *(F.col("features")[i].alias(name) for i, name in enumerate(feature_cols)),
    )
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, maxBins=64, stepSize=0.3, seed=seed
    )
    model = classifier.fit(checkpoint_df(assembled_df.select("label", "features")))
    return UrlModel(_margin_sql(labelled_df.sparkSession, model), suffix_stats)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, the model's ``risk`` score and a ``verdict``.

    A matching rule sets the verdict, with ``block`` winning ties. Otherwise a URL is blocked if its risk is
    at least ``block_threshold``. A ``url`` that is null or lacks ``://`` has an empty host and path, matches
    no rule and falls back to the model. Rows are classified independently, including duplicates. Empty input
    gives empty output.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
        )
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    model_verdict = F.when(F.col("risk") >= block_threshold, "block").otherwise("allow")
    margin = F.expr(model.margin_sql.format(features="risk"))
    # The risk column temporarily holds the feature array until the score overwrites it.
    scored_df = _with_features(pages, model.suffixes, "risk").withColumns(
        {
            "host": url_host(F.col("url")),
            "path": url_path(F.col("url")),
            "risk": 1 / (1 + F.exp(-2 * margin)),
        }
    )
    return derive_columns(
        scored_df,
        longest_match,
        lambda rule: {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], model_verdict),
        },
    )


def _with_features(
    pages: DataFrame, suffix_stats: DataFrame, output_col: str
) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    return join_lookup(
        pages,
        _suffix(url_host(url)),
        suffix_stats,
        lambda stats: {
            output_col: F.array(
                *(value.cast("double") for value in _features(url, stats))
            )
        },
    )


def _features(url: Column, suffix_stats: Column) -> list[Column]:
    host, path = url_host(url), url_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    count_matches = lambda text, pattern: F.regexp_count(text, F.lit(pattern))
    digit_ratio = lambda text: count_matches(text, "[0-9]") / F.greatest(
        F.length(text), F.lit(1)
    )
    n_urls, n_unwanted = (
        F.coalesce(suffix_stats[name], F.lit(0)) for name in ("n_urls", "n_unwanted")
    )
    return [
        F.length(url),
        F.length(host),
        count_matches(host, r"\."),
        count_matches(host, "-"),
        count_matches(path, "[^/]+"),
        digit_ratio(url),
        digit_ratio(host),
        entropy(url),
        entropy(host),
        count_matches(query, "[^&]+"),
        F.length(_suffix(host)),
        n_urls,
        (n_unwanted + SUFFIX_PRIOR / 2) / (n_urls + SUFFIX_PRIOR),
    ]


def _suffix(host: Column) -> Column:
    """Extract the last label of the host (its top-level domain), without the port."""
    return F.substring_index(F.substring_index(host, ".", -1), ":", 1)


def _margin_sql(spark: SparkSession, model: GBTClassificationModel) -> str:
    """Build SQL for the weighted sum of the trees from the saved model, since PySpark has no API to list nodes."""
    model_path = new_scratch_path(spark, "url-trees")
    model.save(model_path)
    reader = spark.read.schema(f"treeID int, nodeData struct<{SAVED_NODE_SCHEMA}>")
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in reader.parquet(escape_glob(f"{model_path}/data")).collect()
    }

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"({node.prediction!r}D)"
        condition = f"{{features}}[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"IF({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return " + ".join(
        f"{weight!r}D * {node_to_sql(tree_id, 0)}"
        for tree_id, weight in enumerate(model.treeWeights)
    )
