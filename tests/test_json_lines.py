"""Tests for JSON Lines ingestion with schema inference. The malformed lines are synthetic."""

import pytest

from hashmark.plans.ingest import PLAYER_FEED_FILE, describe_player_feed
from tests.support import assert_same_rows, collect_rows, write_files

MALFORMED_LINES = [
    '{"ghost": 1',
    '{"ghost": 1} junk',
    '{"ghost": 1}{"ghost": 2}',
    '{"ghost": 1},null]} junk',
    '[{"ghost": 1}]',
    "{'ghost': 1}",
    '{"ghost": NaN}',
    '{"ghost": 1, "ghost": 2}',
    "null",
    '""',
    "7",
    "\t",
]


def describe_feed_lines(warehouse, directory, lines):
    landing = write_files(
        directory, {PLAYER_FEED_FILE: "".join(f"{line}\n" for line in lines)}
    )
    return collect_rows(describe_player_feed(warehouse, landing))


def test_infers_narrowest_compatible_type_for_each_key(warehouse, tmp_path):
    lines = [
        '{"id": 9007199254740993, "share": 1, "mixed": 1, "blank": 1, "flag": true, "none": null, "list": [1]}',
        '{"id": 9007199254740992, "share": 1.0, "mixed": "1", "blank": "", "flag": false, "list": ["", null]}',
        '{"share": 2e0, "mixed": {"inner": 1}, "name": "\\u0041", "deep": {"a": {"b": 1}, "c": null}}',
        '{"name": "A", "deep": {"a": null}, "OBJECT": 1, "a `b`: VOID": 2.5, "_corrupt_record": "x", "whole": 3.0}',
        '  {"name": "a "}  ',
        "{}",
        "   ",
    ]
    expected = [
        ("id", "bigint", 2, 2),
        ("share", "double", 3, 2),
        ("mixed", "string", 3, 2),
        ("blank", "string", 2, 2),
        ("flag", "boolean", 2, 2),
        ("none", "string", 0, 0),
        ("list", "array", 2, None),
        ("name", "string", 3, 2),
        ("deep", "struct", 2, None),
        ("deep.a", "struct", 1, None),
        ("deep.a.b", "bigint", 1, 1),
        ("deep.c", "string", 0, 0),
        ("OBJECT", "bigint", 1, 1),
        ("a `b`: VOID", "double", 1, 1),
        ("_corrupt_record", "string", 1, 1),
        ("whole", "double", 1, 1),
    ]
    assert_same_rows(
        describe_feed_lines(warehouse, tmp_path, lines + MALFORMED_LINES),
        [(*row, 6, len(MALFORMED_LINES)) for row in expected],
    )
    quarantined_df = warehouse.broken_lines("player_feed_objects").read()
    assert sorted(row.line_text for row in quarantined_df.collect()) == sorted(
        MALFORMED_LINES
    )


def test_loads_edge_case_keys_and_reload_overwrites_table(warehouse, tmp_path):
    report = describe_feed_lines(
        warehouse,
        tmp_path,
        ['{"a": 1, "A": "x", "b.c": 2, "empty": {}, "7": [[], {}]}', "cut"],
    )
    assert sorted(row[0] for row in report) == ["7", "A", "a_2", "b.c", "empty"]
    assert {row[2] for row in report} == {1}
    assert describe_feed_lines(warehouse, tmp_path, ['{"z": 1}']) == [
        ("z", "bigint", 1, 1, 1, 0)
    ]


@pytest.mark.parametrize("lines", [[], ["{}"], MALFORMED_LINES])
def test_feed_without_keys_returns_empty_report(warehouse, tmp_path, lines):
    assert describe_feed_lines(warehouse, tmp_path, lines) == []
