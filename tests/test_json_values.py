"""Tests for strict JSON parsing. The malformed payloads are synthetic."""

import json
import random

from hashmark.football import FEATURES
from hashmark.functions.json_values import parse_object
from hashmark.serving.decoding import parse_payloads
from tests.support import make_df, collect_rows

BODY = '{"inputs":[[1,2,3,4,5,6,7]]}'
INJECTION_PAYLOADS = [
    f"{BODY},null]}} junk",
    f'{BODY},null],"x":[1',
    '{"game_id":2},null]} junk',
    f'{BODY}],"pair":[{BODY}',
]


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_payload_with_trailing_content_is_unreadable(spark):
    requests_df = make_df(
        spark, [(text,) for text in [BODY, *INJECTION_PAYLOADS]], payload="string"
    )
    assert (
        collect_rows(parse_payloads(requests_df, FEATURES).select("problem"))
        == [(None,)] + [("unreadable",)] * 4
    )


def test_parse_object_accepts_same_objects_as_json_module(spark):
    rng = random.Random(0)
    tokens = [
        "]",
        "}",
        "[",
        "{",
        ",",
        ":",
        "null",
        " ",
        '"',
        '"x"',
        '"pair"',
        "true",
        "{}",
        "1",
        ",null]}",
    ]
    make_noise = lambda max_tokens: "".join(
        rng.choices(tokens, k=rng.randint(0, max_tokens))
    )
    texts = [
        make_noise(1) + rng.choice([BODY, BODY[:-1], "{}", ""]) + make_noise(5)
        for _ in range(20_000)
    ] + INJECTION_PAYLOADS
    parsed_df = make_df(spark, [(text,) for text in texts], text="string").selectExpr(
        "text", f"{parse_object('text', {'inputs': 'variant'})} IS NOT NULL"
    )
    assert [
        text
        for text, is_parsed in collect_rows(parsed_df)
        if is_parsed != is_object(text)
    ] == []
