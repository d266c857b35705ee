"""Tests for model serving requests and responses. The malformed payloads are synthetic."""

import json
import math
import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hashmark.football import FEATURES, GAME_FILE_COLUMNS, MODEL_NAME
from hashmark.models.scoring import OneTree
from hashmark.plans import serving
from hashmark.plans.ingest import GAMES_FILE
from hashmark.plans.serving_sql import DECODE_REQUESTS
from hashmark.serving.decoding import decode_rows, parse_payloads
from hashmark.serving.encoding import assign_batches, encode_batches
from hashmark.serving.layouts import LAYOUTS
from hashmark.serving.responses import score_through_requests
from hashmark.workspace import read_registry, read_table
from tests import brute_force
from tests.sample_tables import (
    FEATURE_NAMES,
    EDGE_CASE_PAYLOADS,
    FEATURE_ROW,
    named_body,
    plain_body,
    split_body,
)
from tests.support import assert_same_rows, connect, make_df, collect_rows, run_sql

FINITE = st.floats(allow_nan=False, allow_infinity=False)


class JsonObjectPairs(list):
    """A JSON object stored as key-value pairs to preserve duplicate keys."""


def reference_parse(payload):
    """Parse a payload in pure Python and return the expected ``(layout, problem, rows)``."""
    try:
        body = json.loads(
            payload, object_pairs_hook=JsonObjectPairs, parse_constant=int
        )
    except (TypeError, ValueError):
        body = None
    fields = dict(body) if isinstance(body, JsonObjectPairs) else {}
    inputs = fields.get("inputs")
    if isinstance(inputs, JsonObjectPairs):
        layout, columns, arrays = (
            "named",
            [name for name, _ in inputs],
            [values for _, values in inputs],
        )
    elif isinstance(inputs, list):
        layout, columns, arrays = "plain", FEATURE_NAMES, inputs
    elif (
        "inputs" not in fields
        and type(fields.get("columns")) is type(fields.get("data")) is list
    ):
        layout, columns, arrays = "split", fields["columns"], fields["data"]
    else:
        return None, "unreadable", None
    if any(columns.count(name) != 1 for name in FEATURE_NAMES):
        return layout, "bad_columns", None
    feature_indices = [columns.index(name) for name in FEATURE_NAMES]
    if layout == "named":
        arrays = [arrays[i] for i in feature_indices]
    if any(type(values) is not list for values in arrays):
        return layout, "ragged", None
    if any(
        len(values) != len(arrays[0] if layout == "named" else columns)
        for values in arrays
    ):
        return layout, "ragged", None
    rows = (
        list(zip(*arrays, strict=True))
        if layout == "named"
        else [[r[i] for i in feature_indices] for r in arrays]
    )
    if not rows:
        return layout, "no_rows", None
    if not all(
        type(x) in (int, float) and math.isfinite(x) for row in rows for x in row
    ):
        return layout, "bad_value", None
    return layout, None, [[float(x) for x in row] for row in rows]


def parse_with_spark(spark, payloads):
    requests_df = make_df(spark, list(enumerate(payloads)), id="int", payload="string")
    return [row[2:] for row in sorted(parse_payloads(requests_df, FEATURES).collect())]


def test_parser_matches_reference_on_edge_case_payloads(spark):
    nonstandard_payloads = [
        plain_body([[*FEATURE_ROW[:6], 0]]).replace("0]]", f"{x}]]")
        for x in ("NaN", "1e999", "03", "3,")
    ]
    payloads = [*EDGE_CASE_PAYLOADS, *nonstandard_payloads]
    for payload, parsed in zip(
        payloads, parse_with_spark(spark, payloads), strict=True
    ):
        assert parsed == reference_parse(payload), payload


def test_parser_matches_reference_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    bodies = [
        make_body([FEATURE_ROW, FEATURE_ROW])
        for make_body in (split_body, named_body, plain_body)
    ]
    bodies += [
        make_body([[*FEATURE_ROW, "x"]], [*FEATURE_NAMES, "VENUE"])
        for make_body in (split_body, named_body)
    ]
    fragments = [
        "",
        "",
        *'[]{},:"1.e- x',
        "null",
        "true",
        '""',
        "[]",
        "{}",
        '"inputs":',
        '"PUNTS":[1],',
    ]
    payloads = []
    for _ in range(20_000):
        body = rng.choice(bodies)
        offset = rng.randrange(len(body) + 1)
        payloads.append(
            body[:offset] + rng.choice(fragments) + body[offset + rng.randrange(4) :]
        )
    for payload, parsed in zip(
        payloads, parse_with_spark(spark, payloads), strict=True
    ):
        assert parsed == reference_parse(payload), payload


@settings(
    max_examples=5,
    derandomize=True,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(FINITE, st.floats(-1e7, 1e7)), min_size=40, max_size=80))
def test_encode_decode_round_trip_is_lossless(spark, points):
    indexed_rows = [(0, i, *point) for i, point in enumerate(points)]
    df = make_df(spark, indexed_rows, g="int", i="int", a="double", b="double")
    requests_df = encode_batches(
        assign_batches(df, ["g"], ["i"], size=7), ["g"], ["a", "b"]
    )
    parsed_df = parse_payloads(
        requests_df.withColumnRenamed("layout", "sent_as"), ["a", "b"]
    )
    decoded = collect_rows(
        decode_rows(parsed_df, ["a", "b"], ["sent_as", "layout", "batch_no"])
    )
    expected = [
        (layout, layout, i // 7, i % 7, *point)
        for layout in LAYOUTS
        for i, point in enumerate(points)
    ]
    assert sorted(decoded) == sorted(expected)


@pytest.mark.usefixtures("like_a_large_table")
def test_games_are_encoded_in_ordered_batches_of_100(spark, odd_dir):
    x, _, team_ids, game_ids = brute_force.load_usable_games(
        odd_dir, "team_id", "game_id"
    )
    games_by_team = defaultdict(list)
    for team_id, game_id, features in zip(team_ids, game_ids, x.tolist(), strict=True):
        games_by_team[team_id].append(
            (-math.inf if game_id is None else game_id, features)
        )
    expected = {
        (team_id, start // 100, layout): [
            features for _, features in sorted(rows)[start : start + 100]
        ]
        for team_id, rows in games_by_team.items()
        for start in range(0, len(rows), 100)
        for layout in LAYOUTS
    }
    requests = serving.encode_requests(spark, odd_dir).collect()
    assert len(requests) == len(expected)
    for request in requests:
        assert reference_parse(request.payload) == (
            request.layout,
            None,
            expected[request[:3]],
        )
        assert request.n_rows == len(expected[request[:3]])


def test_rejected_requests_are_quarantined_with_payload_and_reason(
    spark, odd_dir, workspace
):
    statuses = serving.validate_requests(spark, odd_dir, workspace).collect()
    payloads = dict(
        run_sql(odd_dir, "SELECT request_id, payload FROM scoring_requests")
    )
    rejected = [
        (r.request_id, payloads[r.request_id], r.status)
        for r in statuses
        if r.status != "ok"
    ]
    assert_same_rows(
        collect_rows(workspace.warehouse.files("refused_requests").read()), rejected
    )


def test_score_requests_is_idempotent(spark, odd_dir, workspace):
    first_responses = collect_rows(serving.score_requests(spark, odd_dir, workspace))
    assert_same_rows(
        collect_rows(serving.score_requests(spark, odd_dir, workspace)), first_responses
    )


def test_client_raises_on_rejected_request(spark, odd_dir):
    scorer = OneTree.of(read_registry(spark, odd_dir).load(MODEL_NAME).tree, FEATURES)
    unvalidated_df = assign_batches(
        read_table(spark, odd_dir, "game_stats"), ["team_id"], ["game_id"]
    )
    with pytest.raises(Exception, match="was refused: bad_payload"):
        score_through_requests(unvalidated_df, ["team_id"], scorer).collect()


def test_ingest_train_and_serve_end_to_end_with_rerun(
    spark, workspace, odd_dir, tmp_path
):
    columns = ", ".join(GAME_FILE_COLUMNS)
    connect(odd_dir).sql(
        f"COPY (SELECT {columns} FROM game_stats) TO '{tmp_path}/{GAMES_FILE}' (HEADER)"
    )
    store = workspace.models
    requests_df = read_table(spark, odd_dir, "scoring_requests")
    x, y = brute_force.load_usable_games(odd_dir)
    for version_no in (1, 2):
        predictions = serving.answer_from_files(
            workspace, str(tmp_path), requests_df
        ).collect()
        tree = store.registry().load(MODEL_NAME, version_no).tree
        expected = [
            (
                *row[:2],
                brute_force.find_leaf(tree, FEATURES, row[3:]).prediction,
                len(y),
                tree.training_rmse(),
            )
            for row in run_sql(odd_dir, DECODE_REQUESTS)
        ]
        assert_same_rows([tuple(row) for row in predictions], expected)
    assert tree.training_rmse() <= 1.05 * brute_force.greedy_rmse(x, y, 4)
    responded_ids_df = (
        workspace.warehouse.read("responses").select("request_id").distinct()
    )
    assert (
        responded_ids_df.count() == requests_df.select("request_id").distinct().count()
    )
