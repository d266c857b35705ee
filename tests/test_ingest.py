"""Tests for file ingestion. The malformed lines in these tests are synthetic."""

import csv
import gzip
import io
import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hashmark.football import GAME_FILE_COLUMNS
from hashmark.plans import ingest as jobs
from hashmark.session import overridden
from hashmark.sources.catalog import Warehouse
from hashmark.sources.files import FileFormat, select_and_cast, read_file
from hashmark.sources.ingest import ingest_directory, ingest_file
from hashmark.sources.landing import file_manifest, infer_csv_schemas
from hashmark.sources.lines import Inbox
from hashmark.sources.quarantine import validate_lines, good_and_bad
from tests.brute_force import pad_fields, split_lines
from tests.sample_tables import GAME_LINE, GAME_HEADER, GAME_ROW
from tests.support import assert_same_rows, make_df, collect_rows, write_files


def read_text(spark, tmp_path, text, **options):
    return read_file(
        spark, f"{write_files(tmp_path, {'t.csv': text})}/t.csv", FileFormat(**options)
    )


def game_line_with_field(position, value):
    fields = GAME_LINE.split(",")
    fields[position] = value
    return ",".join(fields)


def test_reads_short_long_blank_and_quoted_lines(spark, tmp_path):
    text = '\n  \nName,n\n"Lee, Jr.",1\n\n Bo \n"say ""hi""\\",3,extra\n"",\n#x,4\nName,5\n'
    df = read_text(spark, tmp_path, text)
    assert df.dtypes == [("Name", "string"), ("n", "int")]
    assert collect_rows(df) == [
        ("Lee, Jr.", 1),
        (" Bo ", None),
        ('say "hi"\\', 3),
        (None, None),
        ("#x", 4),
        ("Name", 5),
    ]


def random_lines(separator):
    """Generate correctly quoted CSV lines of two to five fields containing special characters."""
    rng = random.Random(separator)
    buffer = io.StringIO()
    tokens = ['"', ",", " ", "\\", "'", "#", "\t", "é", "\u2028", "a", "7", "x" * 130]
    for _ in range(5000):
        fields = [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randint(2, 5))
        ]
        fields[rng.randrange(len(fields))] += "z"
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, delimiter=separator, quoting=quoting, lineterminator="\n"
        ).writerow(fields)
    return buffer.getvalue().split("\n")[:-1]


@pytest.mark.parametrize("separator", [",", " "])
def test_field_splitting_matches_csv_module(spark, tmp_path, separator):
    lines = random_lines(separator)
    columns = dict.fromkeys("abcd", "string")
    df = read_text(
        spark,
        tmp_path,
        "\n".join(lines),
        header=False,
        separator=separator,
        columns=columns,
    )
    assert collect_rows(df) == [
        tuple(pad_fields(fields, 4)) for fields in split_lines(lines, separator)
    ]


def test_ragged_line_detection_matches_csv_module(spark, tmp_path):
    lines = random_lines(",")
    landing = write_files(tmp_path, {"in/t.csv": "\n".join(lines)})
    validated_df = validate_lines(
        Inbox(landing, "in").lines(spark), dict.fromkeys("abcd", "string")
    )
    for row, line, fields in zip(
        validated_df.collect(), lines, split_lines(lines), strict=True
    ):
        if len(fields) == 4:
            assert (row.reason, [row.a, row.b, row.c, row.d]) == (None, fields), line
        else:
            assert (row.reason, row.line_text) == ("ragged", line)


@pytest.mark.parametrize(
    ("values", "sql_type", "last"),
    [
        (["1", "", "-2147483648"], "int", -(2**31)),
        (["1", "2147483648"], "bigint", 2**31),
        (["1", "9223372036854775808"], "string", "9223372036854775808"),
        (["1.5", "9007199254740992"], "double", 2.0**53),
        (["1", "2147483648", "-.5"], "double", -0.5),
        (["true", "FALSE"], "boolean", False),
        (["2024-02-29"], "date", date(2024, 2, 29)),
        (["2024-03-10 02:30:00"], "timestamp_ntz", datetime(2024, 3, 10, 2, 30)),
        (
            ["2024-03-10T02:30:00.25"],
            "timestamp_ntz",
            datetime(2024, 3, 10, 2, 30, 0, 250_000),
        ),
        (["2024-02-29", "2025-02-29"], "string", "2025-02-29"),
        (["1", "true"], "string", "true"),
        (["12:30"], "string", "12:30"),
        (["1", "1d"], "string", "1d"),
        ([""], "string", None),
    ],
)
def test_infers_column_types(spark, tmp_path, values, sql_type, last):
    df = read_text(
        spark, tmp_path, "id,x\n" + "".join(f"1,{value}\n" for value in values)
    )
    assert df.dtypes[1] == ("x", sql_type)
    assert df.collect()[-1].x == last


def test_split_file_has_one_header_and_infers_types_across_partitions(spark, tmp_path):
    text = "n\n" + "".join(f"{i}\n" for i in range(3000)) + "0.5\n"
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_text(spark, tmp_path, text)
        assert df.rdd.getNumPartitions() > 5
        assert (df.dtypes, df.count()) == ([("n", "double")], 3001)


def test_header_and_type_inference_can_be_disabled(spark, tmp_path):
    df = read_text(
        spark,
        tmp_path,
        '1 "a b" 007\n2  x\n',
        header=False,
        infer_types=False,
        separator=" ",
    )
    assert df.columns == ["_c0", "_c1", "_c2"]
    assert collect_rows(df) == [("1", "a b", "007"), ("2", None, "x")]


def test_handles_empty_duplicate_and_special_character_headers(warehouse, tmp_path):
    landing = write_files(tmp_path, {"t.csv": 'a.b,,A.B,"x, `y`"\n1,2,3,4\n'})
    df = ingest_file(warehouse, f"{landing}/t.csv")
    assert df.columns == ["a.b", "_c1", "A.B_2", "x, `y`"]
    assert collect_rows(df) == [(1, 2, 3, 4)]


def test_select_and_cast_recovers_values_from_widened_columns(spark, tmp_path):
    text = "A,B,C,D\n1,1,2025-09-06,1\n1.5,n/a,6 Sept,3000000000\n"
    target_schema = {
        "a": "int",
        "b": "bigint",
        "c": "date",
        "d": "int",
        "absent": "double",
    }
    df = select_and_cast(read_text(spark, tmp_path, text), target_schema)
    assert dict(df.dtypes) == target_schema
    assert collect_rows(df) == [(1, 1, date(2025, 9, 6), 1, None), (None,) * 5]


def test_cast_preserves_bigints_in_mixed_columns_and_nulls_suffixed_numbers(
    spark, tmp_path
):
    df = read_text(
        spark, tmp_path, "id,x\n9007199254740993,1d\n1.5,2f\n-3,NaN\n4,-2.5e1\n"
    )
    ids, values = zip(
        *collect_rows(select_and_cast(df, {"id": "bigint", "x": "double"})), strict=True
    )
    assert ids == (9007199254740993, None, -3, 4)
    assert list(map(str, values)) == ["None", "None", "nan", "-25.0"]
    assert infer_csv_schemas(spark, str(tmp_path)).first().data_type == "double"


def test_tab_only_line_is_not_treated_as_blank(spark, warehouse, tmp_path):
    assert collect_rows(read_text(spark, tmp_path, "x,y\n1,2\n\t\n \n\x01\n")) == [
        ("1", 2),
        ("\t", None),
        ("\x01", None),
    ]
    assert collect_rows(read_text(spark, tmp_path, " \n\t\nx\n")) == [("x",)]
    assert collect_rows(
        read_text(spark, tmp_path, "\t\n", header=False, separator=" ")
    ) == [("\t",)]
    landing = write_files(tmp_path, {jobs.PLAYER_FEED_FILE: "\t\n  \n"})
    assert collect_rows(
        jobs.load_player_feed(warehouse, landing).select("bad_line")
    ) == [("\t",)]


def test_split_files_drop_header_but_keep_identical_data_rows(spark, tmp_path):
    text = "\n" + "name\n" * 2000 + "a,b\n"
    landing = write_files(tmp_path, {"in/a.csv": text, "in/b.csv": text})
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_file(spark, f"{landing}/in/a.csv").count() == 2000
        assert read_file(spark, f"{landing}/in").count() == 4000
        with good_and_bad(Inbox(landing, "in").lines(spark), {"name": "string"}) as (
            valid_df,
            invalid_df,
        ):
            assert (valid_df.count(), invalid_df.count()) == (2 * 1999, 2)


def test_loads_incoming_files_with_hidden_or_special_names(warehouse, tmp_path):
    names = [
        f"incoming/{name}"
        for name in ("a.csv", "_b.csv", ".c.csv", ".csv", "_d=é 1.csv", "e:f.csv")
    ]
    landing = write_files(
        tmp_path,
        dict.fromkeys([*names, "incoming/_x.txt"], f"{GAME_HEADER}\n{GAME_LINE}\n\t\n"),
    )
    report_df = jobs.load_incoming_games(warehouse, landing).select(
        "file_name", "n_lines", "n_loaded", "n_ragged"
    )
    assert_same_rows(collect_rows(report_df), [(name, 2, 1, 1) for name in names])


def test_files_with_special_names_are_listed_and_read_in_place(
    spark, warehouse, tmp_path
):
    names = ["a", ".a.crc", "a:b.csv", "b.gz", "_c.csv", ".d.csv"]
    landing = write_files(tmp_path, dict.fromkeys(names, "n\n1\n2\n"))
    assert sorted(
        row.entry_name for row in file_manifest(spark, landing).collect()
    ) == sorted(names)
    schema_rows = infer_csv_schemas(spark, landing).collect()
    assert sorted(row.file_name for row in schema_rows) == [
        ".d.csv",
        "_c.csv",
        "a:b.csv",
    ]
    loaded_df = ingest_directory(warehouse, landing).filter("status = 'loaded'")
    assert_same_rows(
        collect_rows(loaded_df.select("file_name", "row_count")),
        [("b.gz", 2), ("_c.csv", 2)],
    )

    hidden_file_df = read_file(spark, f"{landing}/_c.csv")
    write_files(landing, {"_c.csv": "n\n3\n4\n"})
    assert collect_rows(hidden_file_df) == [(3,), (4,)]


@pytest.mark.parametrize("name", ["t.csv.gz", "_t.csv.gz"])
def test_decompresses_file_with_codec_suffix_after_extension(spark, tmp_path, name):
    (tmp_path / name).write_bytes(gzip.compress(b"n\n1\n"))
    assert collect_rows(read_file(spark, str(tmp_path / name))) == [(1,)]


def test_inferred_feed_schema_includes_every_json_key(warehouse, tmp_path):
    landing = write_files(
        tmp_path,
        {jobs.PLAYER_FEED_FILE: '{"game_id": 1}\n{"late": 0.5, "game_id": 2}\n{"cut\n'},
    )
    feed_df = jobs.infer_player_feed(warehouse, landing)
    assert feed_df.dtypes == [
        ("_corrupt_record", "string"),
        ("game_id", "bigint"),
        ("late", "double"),
    ]
    assert_same_rows(
        collect_rows(feed_df), [(None, 1, None), (None, 2, 0.5), ('{"cut', None, None)]
    )


EDGE_CASE_FILES = {
    "Games.csv": "id\n1\n1\n\n2\n",
    "_draft.csv": "id,x\n1,2\n",
    "2024.c[s]v": "a,b,c\n",
    "blank.csv": "\n  \n",
    "notes.json": "{}\n{}\n",
    "twice.csv": "a\n1\n",
    "TWICE.txt": "a\n1\n",
    "week-18.csv": "a\n1\n",
    ".env": "a\n",
    "empty.csv": "",
    "old.csv.bak": "a\n",
    "README": "é\n",
    "sub.dir/inner.csv": "a\n1\n",
}


def test_manifest_lists_all_top_level_entries(spark, tmp_path):
    manifest = {
        row[0]: row[1:]
        for row in file_manifest(
            spark, write_files(tmp_path, EDGE_CASE_FILES)
        ).collect()
    }
    assert len(manifest) == len(EDGE_CASE_FILES)
    assert manifest["sub.dir/"] == manifest["empty.csv"] == (0, False)
    assert manifest[".env"] == (2, True)
    assert (manifest["README"], manifest["old.csv.bak"]) == ((3, False), (2, False))


def test_ingest_directory_is_idempotent(warehouse, tmp_path):
    landing = write_files(tmp_path, EDGE_CASE_FILES)
    expected = [
        ("Games.csv", "games", "loaded", 3, 1),
        ("_draft.csv", "_draft", "loaded", 1, 2),
        ("2024.c[s]v", "2024", "loaded", 0, 3),
        ("blank.csv", "blank", "loaded", 0, 0),
        ("notes.json", "notes", "loaded", 1, 1),
        *(
            (name, None, "rejected", None, None)
            for name in ("twice.csv", "TWICE.txt", "week-18.csv", ".env")
        ),
    ]
    for _ in range(2):
        assert_same_rows(collect_rows(ingest_directory(warehouse, landing)), expected)
    tables = {
        table.name for table in warehouse.spark.catalog.listTables(warehouse.database)
    }
    assert {name for name in tables if warehouse.exists(name)} == {
        row[1] for row in expected[:5]
    }
    assert len(os.listdir(landing)) == len(EDGE_CASE_FILES)


def test_warehouse_supports_relative_root_with_space(spark, tmp_path):
    root = os.path.relpath(tmp_path / "my tables")
    warehouse = Warehouse(spark, "relative_root", root)
    for row_count in (3, 5):
        assert warehouse.replace("t", spark.range(row_count)).count() == row_count


def test_rejects_warehouse_inside_landing_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="landing folder"):
        ingest_directory(
            Warehouse(spark, "unused", f"file://{tmp_path}/tables"), str(tmp_path)
        )


def test_schema_report_preserves_original_header_names(spark, tmp_path):
    files = {
        "a.csv": "Id,,id\n1,,2025-09-06 10:00:00\n2\n",
        "b.csv": "x\n",
        "c.csv": " \n",
        "d.txt": "x\n",
    }
    assert_same_rows(
        collect_rows(infer_csv_schemas(spark, write_files(tmp_path, files))),
        [
            ("a.csv", 0, "Id", "int", 0),
            ("a.csv", 1, "", "string", 2),
            ("a.csv", 2, "id", "timestamp", 1),
            ("b.csv", 0, "x", "string", 0),
        ],
    )


def test_reload_overwrites_data_and_schema_only_on_success(warehouse, tmp_path):
    path = f"{tmp_path}/t.csv"
    write_files(tmp_path, {"t.csv": "a,b\n1,2\n3,4\n"})
    ingest_file(warehouse, path)
    write_files(tmp_path, {"t.csv": "c\nx\n"})
    assert ingest_file(warehouse, path).columns == ["c"]
    with pytest.raises(Exception, match="parquet|Parquet"):
        ingest_file(warehouse, path, FileFormat("parquet", columns={"c": "string"}))
    assert collect_rows(warehouse.read("t")) == [("x",)]


def test_reload_with_same_schema_does_not_drop_table(spark, warehouse, monkeypatch):
    warehouse.replace("t", spark.range(3))
    dropped_tables, original_drop = [], warehouse.drop
    monkeypatch.setattr(
        warehouse,
        "drop",
        lambda table: (dropped_tables.append(table), original_drop(table)),
    )
    assert warehouse.replace("t", spark.range(5)).count() == 5
    assert "t" not in dropped_tables
    assert (
        spark.sql(f"SHOW TABLES IN {warehouse.database}")
        .filter("NOT isTemporary")
        .count()
        == 1
    )


def test_table_can_be_overwritten_from_itself(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    doubled_df = warehouse.replace(
        "t", warehouse.read("t").select((F.col("id") * 2).alias("twice"))
    )
    assert sorted(collect_rows(doubled_df)) == [(0,), (2,), (4,)]


def test_rejects_unsafe_names_and_managed_tables(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.replace("../outside", spark.range(1))
    warehouse.create_database()
    spark.range(2).write.saveAsTable(warehouse.full_name("managed"))
    for action in (
        lambda: warehouse.drop("managed"),
        lambda: warehouse.replace("managed", spark.range(1)),
    ):
        with pytest.raises(ValueError, match="not external"):
            action()
    assert warehouse.read("managed").count() == 2


def test_load_games_casts_to_expected_schema(warehouse, tmp_path):
    text = f"{GAME_HEADER}\n{GAME_LINE}\n{game_line_with_field(9, '1.5')}\n{game_line_with_field(4, 'n/a')}\n"
    games_df = jobs.load_games(
        warehouse, write_files(tmp_path, {jobs.GAMES_FILE: text})
    )
    assert dict(games_df.dtypes) == GAME_FILE_COLUMNS
    expected = [
        GAME_ROW,
        (*GAME_ROW[:9], None, *GAME_ROW[10:]),
        (*GAME_ROW[:4], None, *GAME_ROW[5:]),
    ]
    assert_same_rows(collect_rows(games_df), expected)


@pytest.mark.usefixtures("like_a_large_table")
def test_rushers_are_sorted_and_ties_share_rank(warehouse, tmp_path):
    players_csv = (
        "TEAM_ID,player_name,field_position,RUSHING_YARDS,passing_yards\n"
        + "".join(
            f"{team},P{n},RB,{yards},0\n"
            for n, (team, yards) in enumerate(
                [(1, 63), (1, "?"), (1, 158), (1, 63), (2, 200), ("", 9), (1, -2)]
            )
        )
    )
    teams_csv = "team_id,team_short\n1,SF\n2,sf\n,SF\n"
    landing = write_files(
        tmp_path, {jobs.PLAYERS_FILE: players_csv, jobs.TEAMS_FILE: teams_csv}
    )
    ranked_df = jobs.load_and_rank_rushers(warehouse, landing).select(
        "yards_rank", "rushing_yards"
    )
    assert collect_rows(ranked_df) == [(1, 158), (2, 63), (2, 63), (4, -2), (5, None)]


def test_legacy_file_has_seven_columns_regardless_of_first_line(warehouse, tmp_path):
    text = '1 2\n 2 "Bo Lee"  QB 07 x y z\n   \n'
    landing = write_files(tmp_path, {jobs.LEGACY_PLAYERS_FILE: text})
    assert_same_rows(
        collect_rows(jobs.load_legacy_players(warehouse, landing)),
        [("1", "2", *[None] * 5), (None, "2", "Bo Lee", None, "QB", "07", "x")],
    )


def test_malformed_json_lines_are_preserved(warehouse, tmp_path):
    malformed_lines = [
        '{"game_id": 1',
        "[]",
        '[{"game_id": 1}]',
        "null",
        "7",
        '{"game_id": 1} x',
        "{'game_id': 1}",
    ]
    lines = [
        '{"PLAYER_NAME": " T\\u00e9o ", "game_id": 9007199254740993, "extra": {"a": [1]}}',
        '{"game_id": "1", "team_id": 1.5, "player_id": true, "RUSHING_YARDS": null, "PASSING_YARDS": -3}',
        '{"player_name": "wrong case"}',
        "  ",
        *malformed_lines,
    ]
    landing = write_files(tmp_path, {jobs.PLAYER_FEED_FILE: "\n".join(lines) + "\n"})
    assert_same_rows(
        collect_rows(jobs.load_player_feed(warehouse, landing)),
        [
            (2**53 + 1, None, None, " Téo ", None, None, None, None),
            (*[None] * 6, -3, None),
            (None,) * 8,
            *((*[None] * 7, line) for line in malformed_lines),
        ],
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_self_describing_formats_round_trip(spark, warehouse, tmp_path, file_format):
    rows = [(1, ""), (2, None), (3, 'a,"b"\né')]
    make_df(spark, rows, id="bigint", name="string").write.format(file_format).save(
        f"{tmp_path}/t.x"
    )
    options = FileFormat(file_format, header=False, infer_types=False, separator=" ")
    assert_same_rows(
        collect_rows(ingest_file(warehouse, f"{tmp_path}/t.x", options)), rows
    )


def test_invalid_lines_are_quarantined_with_raw_text_and_reason(warehouse, tmp_path):
    ragged = [GAME_LINE + ",", GAME_LINE.rpartition(",")[0], '"unclosed,' + GAME_LINE]
    mistyped = [
        GAME_HEADER,
        game_line_with_field(10, "3000000000"),
        game_line_with_field(10, " 471"),
        game_line_with_field(10, "+471"),
        game_line_with_field(9, "1.0"),
        game_line_with_field(8, "NaN"),
        game_line_with_field(3, "2025-02-30"),
        game_line_with_field(3, "2025-9-6"),
    ]
    valid = [
        GAME_LINE,
        GAME_LINE,
        game_line_with_field(5, '"W, in overtime"'),
        "," * 12,
    ]
    files = {
        "incoming/a 1+%20.csv": "\n".join(
            ["", GAME_HEADER, *valid, " ", *ragged, *mistyped, ""]
        ),
        "incoming/no_header.csv": f"{GAME_LINE}\n{ragged[0]}\n",
        "incoming/header_only.csv": f"{GAME_HEADER}\n",
        "incoming/other.txt": f"{GAME_HEADER}\n{GAME_LINE}\n",
        "incoming/deeper/b.csv": f"{GAME_HEADER}\n{GAME_LINE}\n",
    }
    landing = write_files(tmp_path, files)
    for _ in range(2):
        assert_same_rows(
            collect_rows(jobs.load_incoming_games(warehouse, landing)),
            [
                ("incoming/a 1+%20.csv", 15, 4, 3, 8, 3 * 471),
                ("incoming/no_header.csv", 1, 0, 1, 0, 0),
            ],
        )
    assert_same_rows(
        collect_rows(
            warehouse.read("incoming_games_quarantine").select("line_text", "reason")
        ),
        [
            *((line, "ragged") for line in [*ragged, ragged[0]]),
            *((line, "mistyped") for line in mistyped),
        ],
    )
    assert (
        collect_rows(warehouse.read("incoming_games").drop("file_name")).count(GAME_ROW)
        == 2
    )
