"""Small test tables covering edge cases. All names, statistics and malformed payloads are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hashmark.football import FEATURES, GAME_FILE_COLUMNS, TABLES
from hashmark.models.registry import VERSION_COLUMNS
from tests.support import arrow_schema

FEATURE_NAMES = [name.upper() for name in FEATURES]
FEATURE_ROW = [26, 14, 6.9, 1, 471, 0, 3]
# Falls in the middle of the DST gap in the test time zone.
START_TIME = datetime(2024, 3, 10, 2, 30)
INT_MAX = 2**31 - 1
GAME_HEADER = ",".join(GAME_FILE_COLUMNS).upper()
GAME_LINE = "10000000001,7,2025,2025-09-06,21,W,26,14,6.9,1,471,0,3"
GAME_ROW = (10000000001, 7, 2025, date(2025, 9, 6), 21, "W", 26, 14, 6.9, 1, 471, 0, 3)

NODE_TYPE = pa.struct(
    [
        ("id", pa.int32()),
        ("feature", pa.string()),
        ("threshold", pa.float64()),
        ("left_id", pa.int32()),
        ("right_id", pa.int32()),
        ("prediction", pa.float64()),
        ("gain", pa.float64()),
        ("row_count", pa.int64()),
    ]
)
SCHEMAS = {
    **{name: arrow_schema(columns) for name, columns in TABLES.items()},
    "model_versions": arrow_schema(VERSION_COLUMNS),
    "model_runs": pa.schema(
        [
            ("run_id", pa.string()),
            ("started_at", pa.timestamp("us")),
            ("max_depth", pa.int32()),
            ("nodes", pa.list_(NODE_TYPE)),
        ]
    ),
}
TEAMS = [
    (1, "SF", "Sellow Ferrymen", "Coast"),
    (1, "SF", "Sellow Ferrymen", "Coast"),
    (2, "SF", "South Foxes", "coast"),
    (3, "sf", "Zürich Ämmer", None),
    (4, "SF ", None, "Hills"),
    (5, None, "No Code", "Hills"),
    (6, "TW", "Two Names", "Coast"),
    (6, "TX", "Another Name", "Hills"),
    (7, "ID", "Idle", "Plains"),
    (None, "SF", "No Id", "Coast"),
]
VERSIONS = [
    ("decisiontree", 1, "shallow", "Archived"),
    ("decisiontree", 2, "deep", "Production"),
    ("decisiontree", 9, "leaf", "Production"),
    ("decisiontree", 10, "medium", "None"),
    ("DecisionTree", 1, "shallow", "Staging"),
    ("DecisionTree", 3, "shallow", "None"),
    ("lost", 1, "medium", "Production"),
    ("lost", 2, "no such run", "Staging"),
    ("gone", 1, "no such run", "Production"),
]


def split_body(rows, names=FEATURE_NAMES, **more):
    return json.dumps({"columns": names, "data": rows, **more})


def named_body(rows, names=FEATURE_NAMES):
    return json.dumps(
        {"inputs": {name: [row[i] for row in rows] for i, name in enumerate(names)}}
    )


def plain_body(rows):
    return json.dumps({"inputs": rows})


EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    "{}",
    f"[{plain_body([FEATURE_ROW])}]",
    plain_body([FEATURE_ROW])[:-3],
    plain_body([FEATURE_ROW]) + " and more",
    plain_body([FEATURE_ROW]) + "]",
    plain_body([FEATURE_ROW]) + "," + plain_body([FEATURE_ROW]),
    plain_body([FEATURE_ROW]).replace('"', "'"),
    json.dumps({"inputs": json.dumps([FEATURE_ROW])}),
    json.dumps({"inputs": None, "columns": FEATURE_NAMES, "data": [FEATURE_ROW]}),
    json.dumps({"inputs": [FEATURE_ROW, FEATURE_ROW], "columns": ["X"], "data": 3}),
    json.dumps({"INPUTS": [FEATURE_ROW]}),
    json.dumps(
        {"meta": {"inputs": {}}, "columns": FEATURE_NAMES, "data": [FEATURE_ROW]}
    ),
    json.dumps({"columns": FEATURE_NAMES}),
    json.dumps({"columns": "all", "data": [FEATURE_ROW]}),
    json.dumps({"inputs": [FEATURE_ROW]}, indent=2),
    '{"meta": {"a": 1, "a": 2}, ' + plain_body([FEATURE_ROW])[1:],
    '{"\\u0069nputs": [[2.6e1, 14, 69E-1, -0.0, 471, 0, 3]]}',
    plain_body([]),
    plain_body([[]]),
    plain_body(FEATURE_ROW),
    plain_body([FEATURE_ROW, FEATURE_ROW[:6]]),
    plain_body([[*FEATURE_ROW, 1]]),
    plain_body([FEATURE_ROW, None]),
    *(
        plain_body([FEATURE_ROW, [*FEATURE_ROW[:6], value]])
        for value in (None, "3", "NaN", True, [3], {"n": 3})
    ),
    plain_body([[10**30, 1e-300, 0.1 + 0.2, -1, 2**63, 0, 3]]),
    split_body([]),
    split_body([], []),
    split_body([FEATURE_ROW[::-1]], FEATURE_NAMES[::-1], index=[7]),
    split_body([["away", *FEATURE_ROW, None]], ["VENUE", *FEATURE_NAMES, "VENUE"]),
    split_body([[1, *FEATURE_ROW]], [None, *FEATURE_NAMES]),
    split_body([FEATURE_ROW], list(FEATURES)),
    split_body([FEATURE_ROW[:6]], FEATURE_NAMES[:6]),
    split_body([[*FEATURE_ROW, 3]], [*FEATURE_NAMES, "PUNTS"]),
    split_body([FEATURE_ROW], [*FEATURE_NAMES[:6], FEATURE_NAMES[0]]),
    split_body([FEATURE_ROW], [*FEATURE_NAMES, "VENUE"]),
    split_body([FEATURE_ROW, "text"]),
    named_body([]),
    json.dumps({"inputs": {}}),
    named_body([FEATURE_ROW[::-1], FEATURE_ROW[::-1]], FEATURE_NAMES[::-1]),
    named_body([FEATURE_ROW]).replace("[3]", "[3, 4]"),
    named_body([FEATURE_ROW]).replace("[3]", "3"),
    named_body([FEATURE_ROW]).replace("[3]", '["3"]'),
    named_body([FEATURE_ROW]).replace("[3]", '[3], "PUNTS": [3]'),
    named_body([FEATURE_ROW]).replace(
        "[3]", '[3], "VENUE": "away", "VENUE": [1, 2, 3]'
    ),
    named_body([FEATURE_ROW]).replace(
        "[3]}", '[3], "PUNTS": [3]}, ' + split_body([FEATURE_ROW])[1:-1]
    ),
]


def random_feature_row(rng):
    yards = rng.randint(150, 550)
    downs = yards // 18 + rng.randint(-3, 3)
    yards_per_play = round(yards / rng.uniform(55, 70), 1)
    return [
        downs,
        downs // 2,
        yards_per_play,
        rng.randint(0, 3),
        yards,
        rng.randint(0, 3),
        rng.randint(1, 8),
    ]


def random_tree(rng, max_depth):
    """Generate shuffled node records with non-contiguous IDs and thresholds that can equal feature values."""
    node_ids = iter(rng.sample([*range(-50, 0), *range(1, 5000)], 2 ** (max_depth + 1)))
    nodes = []

    def build_subtree(node_id, depth):
        prediction = rng.choice([0.0, 0.3, 0.5, 1.0, rng.random(), rng.random()])
        node = {
            "id": node_id,
            "prediction": prediction,
            "row_count": rng.randint(1, 900),
        }
        if depth < max_depth and (depth < 2 or rng.random() < 0.8):
            feature_index = rng.randrange(len(FEATURES))
            node.update(
                feature=FEATURES[feature_index],
                threshold=float(random_feature_row(rng)[feature_index]),
            )
            node.update(
                left_id=next(node_ids), right_id=next(node_ids), gain=rng.random() / 10
            )
            build_subtree(node["left_id"], depth + 1)
            build_subtree(node["right_id"], depth + 1)
        nodes.append(node)

    build_subtree(0, 0)
    rng.shuffle(nodes)
    return nodes


def _add_nulls_and_duplicates(rng, rows):
    """Inject nulls and duplicates, then skew the data so one row makes up a third of the table."""
    rows = [
        tuple(None if rng.random() < 0.03 else value for value in row) for row in rows
    ]
    non_null_row = next(row for row in rows if None not in row)
    rows += rng.sample(rows, len(rows) // 10)
    rows += [non_null_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _games(rng):
    rows = []
    for _ in range(700):
        features = random_feature_row(rng)
        strength = features[4] - 60 * features[5] - 30 * features[3] + rng.gauss(0, 60)
        outcome = "W" if strength > 220 else "L"
        if rng.random() < 0.08:
            outcome = rng.choice(["T", "w", "W ", ""])
        if rng.random() < 0.04:
            features[2] = rng.choice([math.nan, math.inf, -math.inf, -0.0, 0.0])
        game_id = rng.choice([-7, *range(120), 2**40])
        game_date = date(2021, 12, 25) + timedelta(days=rng.randrange(20))
        reported_at = START_TIME + timedelta(hours=rng.randrange(3))
        team_id = rng.choice([1, 1, 2, 3, 4, 5, 6, 99])
        season = rng.choice([2020, 2021, 2023])
        rows.append(
            (
                game_id,
                team_id,
                season,
                game_date,
                rng.randint(0, 45),
                outcome,
                *features,
                reported_at,
            )
        )
    boundary_row = (
        3,
        1,
        2020,
        date(1969, 12, 28),
        INT_MAX,
        "W",
        1,
        1,
        1.0,
        0,
        -150,
        0,
        0,
        START_TIME,
    )
    return [*_add_nulls_and_duplicates(rng, rows), boundary_row, boundary_row]


def _players(rng):
    names = [
        "Ann Lee",
        "ann lee",
        "Ånn Lee",
        "",
        'Bo "Jet", Jr.\n',
        "\U0001f3c8",
        "Ａ",
        "x" * 3000,
    ]
    rows = [
        (
            rng.randrange(-5, 125),
            rng.choice([1, 1, 2, 3, 4, 5, 6, 98]),
            rng.randrange(25),
            rng.choice(names),
            rng.choice(["QB", "RB", "rb", "WR"]),
            rng.choice([2020, 2021]),
            rng.choice([0, 0, -3, 63, 158, rng.randint(-10, 160)]),
            rng.choice([0, 0, rng.randint(0, 400)]),
            rng.randint(0, 100),
            START_TIME + timedelta(hours=rng.randrange(2)),
        )
        for _ in range(1200)
    ]
    boundary_rows = [
        (1, 1, 30, "Most", "P", 2020, INT_MAX, INT_MAX, 0, START_TIME),
        (2, 1, 30, "Most", "P", 2020, INT_MAX, -INT_MAX - 1, 0, START_TIME),
        (1, 2, 31, "Constant", "K", 2020, 0, 0, 0, START_TIME),
        (1, 2, 32, "No yards", "LS", 2020, None, None, None, None),
    ]
    return _add_nulls_and_duplicates(rng, rows) + boundary_rows


def _listing():
    names = [
        "a.csv",
        "A.txt",
        "b.",
        ".env",
        "c.csv.gz",
        "d",
        "e-f.csv",
        "é.csv",
        "K.csv",
        "k.csv",
    ]
    entries = [
        (folder, name, 2**40)
        for folder in ("x", "X")
        for name in [*names, "g\n.csv", "_9.csv"]
    ]
    entries += [("y", "a.csv", 1), ("y", "a.txt", 0), ("y", "sub.dir/", 0)]
    return [(*entry, START_TIME) for entry in entries]


def _requests(rng):
    payloads = [
        rng.choice([split_body, named_body, plain_body])(
            [random_feature_row(rng) for _ in range(batch_size)]
        )
        for batch_size in [1] * 60 + [3] * 20 + [250]
    ]
    model_keys = [version[:2] for version in VERSIONS] + [
        ("decisiontree", 4),
        ("other", 1),
    ]
    rows = [
        (
            request_id,
            START_TIME + timedelta(minutes=41 * request_id),
            *rng.choice(model_keys),
            payload,
        )
        for request_id, payload in enumerate([*payloads, *EDGE_CASE_PAYLOADS], start=-3)
    ]
    rows += rng.sample(rows, 20) + [rows[0]] * 70
    rng.shuffle(rows)
    return rows


def edge_case_tables():
    rng = random.Random(7)
    depths = {
        "leaf": 0,
        "shallow": 2,
        "medium": 4,
        "deep": 9,
        "Zed": 1,
        "abe": 1,
        "old": 3,
    }
    runs = [
        (
            run_id,
            START_TIME - timedelta(days=run_id == "old"),
            depth + (run_id == "shallow"),
            random_tree(rng, depth),
        )
        for run_id, depth in depths.items()
    ]
    return {
        "team_lookup": TEAMS,
        "game_stats": _games(rng),
        "player": _players(rng),
        "store_listing": _listing(),
        "model_runs": runs,
        "model_versions": [(*version, START_TIME) for version in VERSIONS],
        "scoring_requests": _requests(rng),
    }


def arrow_table(table_name, rows):
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir, tables, n_files=3):
    """Write each table as a directory of Parquet files so that Spark reads it in multiple tasks."""
    for name, rows in tables.items():
        table_dir = Path(output_dir, f"{name}.parquet")
        table_dir.mkdir()
        for part in range(n_files):
            pq.write_table(
                arrow_table(name, rows[part::n_files]),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)
