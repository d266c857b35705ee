"""Build responses to scoring requests. An invalid request yields an error row without affecting the others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.models.registry import VERSION_KEY, Registry
from hashmark.models.scoring import (
    LEAF_PREDICTION_COL,
    TREE_COL,
    FEATURE_VALUES_COL,
    Scorer,
)
from hashmark.operators.joins import join_groups
from hashmark.serving.decoding import parse_payloads
from hashmark.serving.encoding import encode_batches
from hashmark.serving.layouts import SPLIT
from hashmark.session import stored
from hashmark.sources.catalog import Warehouse
from hashmark.sources.tables import SnapshotTable

RESPONSE_COLUMNS = {"row_pos": "int", "prediction": "double", "error_code": "string"}
RESPONSES_TABLE = "responses"
BAD_PAYLOAD = "bad_payload"
UNKNOWN_MODEL = "unknown_model"
OK = "ok"


def deduplicate_requests(
    requests_df: DataFrame, keep: Sequence[str] = VERSION_KEY
) -> DataFrame:
    """Return distinct requests with their ``request_id``, ``payload`` and the ``keep`` columns.

    Duplicate deliveries match in every column, so hash aggregation can combine them before the shuffle.
    """
    return requests_df.select("request_id", *keep, "payload").distinct()


def build_responses(
    requests_df: DataFrame, scorer: Scorer, keep: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return a ``prediction`` for each feature row, or a single ``error_code`` row for a failed request."""
    error_code = F.when(F.col("problem").isNotNull(), BAD_PAYLOAD).when(
        F.col(TREE_COL).isNull(), UNKNOWN_MODEL
    )
    exploded_rows = F.posexplode_outer(
        F.when(F.col("error_code").isNull(), F.col("feature_rows"))
    )
    prepared_df = (
        scorer.attach(parse_payloads(requests_df, scorer.features))
        .withColumn("error_code", error_code)
        .select(
            *keep,
            TREE_COL,
            "error_code",
            exploded_rows.alias("row_pos", FEATURE_VALUES_COL)
        )
    )
    prediction = F.when(F.col("error_code").isNull(), F.col(LEAF_PREDICTION_COL))
    return scorer.find_leaves(prepared_df).select(
        *keep, "row_pos", prediction.alias("prediction"), "error_code"
    )


def score_request_log(
    requests_df: DataFrame,
    registry: Registry,
    features: Sequence[str],
    warehouse: Warehouse,
) -> DataFrame:
    """Score a request log with the requested model versions and overwrite the ``responses`` table."""
    scorer = registry.forest_by_version(features)
    return warehouse.replace(
        RESPONSES_TABLE, build_responses(deduplicate_requests(requests_df), scorer)
    )


def quarantine_invalid_requests(
    parsed_df: DataFrame,
    status: Column,
    result_cols: Sequence[Column | str],
    quarantine_table: SnapshotTable,
) -> DataFrame:
    """Overwrite the quarantine table with non-``ok`` requests, including their payload and rejection reason.

    Return ``request_id``, ``status`` and ``result_cols`` for all requests. The result is materialized so
    that payloads are parsed only once.
    """
    is_rejected = F.col("status") != OK
    validated_df = stored(
        parsed_df.withColumn("status", status).select(
            "request_id",
            "status",
            *result_cols,
            F.when(is_rejected, F.col("payload")).alias("payload")
        )
    )
    quarantine_table.replace(
        validated_df.filter(is_rejected).select(
            "request_id", "payload", F.col("status").alias("reason")
        )
    )
    return validated_df.drop("payload")


def validate_request_log(
    requests_df: DataFrame,
    versions_df: DataFrame,
    features: Sequence[str],
    quarantine_table: SnapshotTable,
) -> DataFrame:
    """Quarantine invalid requests and return each request's ``layout``, ``status`` and, if valid, ``n_rows``."""
    known_versions_df = versions_df.select(*VERSION_KEY, F.lit(True).alias("_known"))
    parsed_df = parse_payloads(deduplicate_requests(requests_df), features).join(
        known_versions_df, list(VERSION_KEY), "left"
    )
    status = F.coalesce(
        "problem", F.when(F.col("_known").isNull(), UNKNOWN_MODEL), F.lit(OK)
    )
    n_rows = F.when(F.col("status") == OK, F.array_size("feature_rows")).alias("n_rows")
    validated_df = quarantine_invalid_requests(
        parsed_df, status, ["layout", n_rows], quarantine_table
    )
    return validated_df.select("request_id", "layout", "status", "n_rows")


def score_through_requests(
    batched_df: DataFrame, group_cols: Sequence[str], scorer: Scorer
) -> DataFrame:
    """Simulate a client by scoring batches from ``assign_batches`` as JSON and joining the predictions back.

    The scorer receives only the serialized requests. A rejected request fails the job.
    """
    request_key = [*group_cols, "batch_no"]
    requests_df = encode_batches(
        batched_df, group_cols, scorer.features, [SPLIT]
    ).select(*request_key, "payload")
    error_message = F.format_string(
        "Request %s was refused: %s", F.to_json(F.struct(*request_key)), "error_code"
    )
    # Raise inside the join key: error rows have a null row_pos, so the join would otherwise drop them silently.
    row_pos = F.when(F.col("error_code").isNull(), F.col("row_pos")).otherwise(
        F.raise_error(error_message)
    )
    responses_df = build_responses(requests_df, scorer, request_key).select(
        *request_key, row_pos.alias("row_pos"), "prediction"
    )
    return join_groups(batched_df, responses_df, [*request_key, "row_pos"])


def replay_request_log(
    requests_df: DataFrame, registry: Registry, features: Sequence[str]
) -> DataFrame:
    """Replay requests against each model's latest version and summarize prediction changes per requested version."""
    requested_scorer = registry.forest_by_version(features)
    latest_versions_df = registry.highest_versions().withColumnRenamed(
        "version_no", "newest_version"
    )
    latest_scorer = registry.forest(latest_versions_df, ["model_name"], features)

    def predict(df: DataFrame, scorer: Scorer, output_col: str) -> DataFrame:
        prepared_df = scorer.attach(df).filter(F.col(TREE_COL).isNotNull())
        passthrough_cols = [
            column for column in prepared_df.columns if column != TREE_COL
        ]
        return scorer.find_leaves(prepared_df).select(
            *passthrough_cols, F.col(LEAF_PREDICTION_COL).alias(output_col)
        )

    features_df = parse_payloads(deduplicate_requests(requests_df), features).select(
        *VERSION_KEY, F.posexplode("feature_rows").alias("row_pos", FEATURE_VALUES_COL)
    )
    abs_change = F.abs(F.col("replayed") - F.col("answered"))
    return (
        predict(
            predict(features_df, requested_scorer, "answered"),
            latest_scorer,
            "replayed",
        )
        .groupBy(*VERSION_KEY, "newest_version")
        .agg(
            F.count_if(F.col("row_pos") == 0).alias("n_requests"),
            F.count("*").alias("n_rows"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )
