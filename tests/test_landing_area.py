"""Tests for landing areas with multipart files, many files, nested directories, schema drift and plain text."""

import os

import pytest
from pyspark.sql import functions as F

from hashmark.plans import ingest as jobs
from hashmark.session import overridden
from hashmark.sources import listing
from hashmark.sources.files import FileFormat, prepare_scans, read_file
from hashmark.sources.ingest import (
    FORMATS_BY_EXTENSION,
    ingest_directory,
    ingest_file,
    ingest_tree,
)
from hashmark.sources.landing import file_manifest, infer_csv_schemas
from hashmark.sources.listing import list_entries
from tests.support import assert_same_rows, make_df, collect_rows, write_files


def make_part_files(name, *contents):
    return {
        f"{name}/part-{index}-of-{len(contents)}": text
        for index, text in enumerate(contents)
    }


def last_execution_id(spark):
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().executionId() if executions.nonEmpty() else -1


@pytest.mark.parametrize("name", ["t.csv", "_t.gz"])
def test_multipart_file_is_read_as_single_file_with_one_header(spark, tmp_path, name):
    parts = ["", " \n", "\n" * 2500 + "n,m\n" * 400, *["n,m\n1,2\n"] * 8, "x\n" * 900]
    landing = write_files(
        tmp_path,
        {
            **make_part_files(name, *parts),
            f"{name}/notes": "no part\n",
            "whole": "".join(parts),
        },
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1250"}):
        multipart_df = read_file(spark, f"{landing}/{name}")
        single_file_df = read_file(spark, f"{landing}/whole")
        assert (multipart_df.columns, multipart_df.count()) == (
            ["n", "m"],
            399 + 16 + 900,
        )
        assert_same_rows(collect_rows(multipart_df), collect_rows(single_file_df))


def test_multipart_files_are_treated_as_single_files_and_must_be_complete(
    spark, warehouse, tmp_path
):
    files = {
        **make_part_files("a.csv", "\ufeffn\r\n1\r\n", "0.5\n"),
        **make_part_files("b c.csv", "n\n", '1\n""\n'),
        "d/e": "1",
    }
    landing = write_files(tmp_path, files)
    expected = [("a.csv", 13, True), ("b c.csv", 7, True), ("d/", 0, False)]
    assert sorted(collect_rows(file_manifest(spark, landing))) == expected
    expected = [("a.csv", 0, "n", "double", 0), ("b c.csv", 0, "n", "int", 1)]
    assert sorted(collect_rows(infer_csv_schemas(spark, landing))) == expected
    assert sorted(collect_rows(ingest_file(warehouse, f"{landing}/a.csv"))) == [
        (0.5,),
        (1.0,),
    ]
    with pytest.raises(ValueError, match="complete"):
        read_file(spark, f"{write_files(tmp_path, {'f.csv/part-1-of-2': 'n'})}/f.csv")


def test_infers_schemas_for_many_files_in_one_pass(spark, tmp_path):
    values_by_type = {
        "int": "1",
        "double": "0.5",
        "date": "2024-02-29",
        "boolean": "true",
        "string": "n",
    }
    expected = {
        f"f{i} +%é.csv": [("n", [*values_by_type][i % 5]), *[("m", "int")] * (i % 2)]
        for i in range(500)
    }
    make_lines = lambda columns: (
        ",".join(n for n, _ in columns),
        ",".join(values_by_type[t] for _, t in columns),
    )
    landing = write_files(
        tmp_path,
        {name: "\n".join(make_lines(columns)) for name, columns in expected.items()},
    )
    previous_execution_id = last_execution_id(spark)
    scans = prepare_scans(spark, [f"{landing}/{name}" for name in expected])
    assert last_execution_id(spark) == previous_execution_id + 1
    assert [
        [(f.name, f.dataType.simpleString()) for f in scan.inferred] for scan in scans
    ] == list(expected.values())


def test_lists_large_directory_without_py4j_call_per_entry(
    spark, tmp_path, monkeypatch
):
    for i in range(100_000):
        os.mknod(tmp_path / f"{'._a'[i % 3]}{i}")
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: (calls.append(1), original_send(*args, **kwargs))[1],
    )
    prefix_counts_df = (
        file_manifest(spark, str(tmp_path))
        .groupBy(F.left("entry_name", F.lit(1)))
        .count()
    )
    assert dict(collect_rows(prefix_counts_df)) == {
        ".": 33_334,
        "_": 33_333,
        "a": 33_333,
    }
    assert len(calls) < 5000


@pytest.mark.parametrize(
    "way", ["here", "in tasks", "in a store that only Hadoop opens"]
)
def test_recursive_listing_is_consistent_across_driver_executors_and_hadoop(
    spark, tmp_path, monkeypatch, way
):
    names = ["a", ".a.crc", "_x/.y/z é+%.csv", "_x/b:c", "d/e/f/g", "d/line\nbreak"]
    root = write_files(tmp_path / "a b", {name: name[1:] for name in names})
    (tmp_path / "a b/empty").mkdir()
    expected = [
        (
            str(path.relative_to(root)),
            0 if path.is_dir() else path.stat().st_size,
            path.is_dir(),
        )
        for path in (tmp_path / "a b").rglob("*")
    ]
    original_list_in_tasks = listing._list_in_tasks
    calls = []
    monkeypatch.setattr(
        listing,
        "_list_in_tasks",
        lambda *args: (calls.append(1), original_list_in_tasks(*args))[1],
    )
    monkeypatch.setattr(listing, "FEW_FOLDERS", 32 if way == "here" else 0)
    with overridden(
        spark, {"fs.viewfs.mounttable.listed.link./top": tmp_path.as_uri()}
    ):
        if "Hadoop" in way:
            root, expected = "viewfs://listed/top/a b", [
                row for row in expected if not row[0].endswith(".crc")
            ]
        assert_same_rows(collect_rows(list_entries(spark, root)), expected)
    assert bool(calls) == (way == "in tasks")


def test_ingest_tree_selects_reader_by_extension_and_reports_every_file(
    warehouse, tmp_path
):
    loaded = {
        "Games.dat": ("id,x\n1,\n\n2\n", "games", "csv", 2, 2, 2),
        "feeds/deep/p.JSON": (
            '{"a": 1, "b": {"c": null}}\n{"a": null}\ncut\n',
            "feeds_deep_p",
            "json",
            2,
            2,
            2,
        ),
        "feeds/q.json": ('{"z": true}\n', "feeds_q", "json", 1, 1, 0),
        "_old/_notes.Txt": ("a,b\n\n  \n", "_old__notes", "text", 3, 1, 0),
    }
    rejected = ["a/b.csv", "A_B.txt", "c/.env", "c_.csv", "v1.2/d.csv", "e-f.csv"]
    skipped = {"empty.csv": "", "g.h/README": "x", "i.csv.bak": "x"}
    files = (
        {name: case[0] for name, case in loaded.items()}
        | dict.fromkeys(rejected, "x\n")
        | skipped
    )
    landing = write_files(
        tmp_path, files | make_part_files("big/log.txt", "1\n", "2\n")
    )
    expected = [
        *((name, "loaded", *case[1:]) for name, case in loaded.items()),
        ("big/log.txt", "loaded", "big_log", "text", 2, 1, 0),
        *(
            (name, "rejected" if name in rejected else "skipped", *[None] * 5)
            for name in (*rejected, *skipped)
        ),
    ]
    for _ in range(2):
        assert_same_rows(collect_rows(ingest_tree(warehouse, landing)), expected)
    assert warehouse.read("feeds_q").dtypes == [
        ("z", "boolean")
    ] and not warehouse.exists("a_b")
    report_df = ingest_directory(
        warehouse, f"{landing}/feeds", by_extension=FORMATS_BY_EXTENSION
    )
    assert collect_rows(report_df) == [("q.json", "q", "loaded", 1, 1)]


def test_load_raw_lines_preserves_every_line_of_visible_files(warehouse, tmp_path):
    lines = ["A,b", "", "  ", ' "é" \\n\t', "A,b"]
    text = "".join(f"{line}\n" for line in lines)
    included = ["a.txt", "k=v/b +%20é.csv", "c/d/e.json"]
    excluded = [
        "_k=v/a.txt",
        "c/.a.txt",
        "c/_metadata.txt",
        "a.TXT",
        "a.csv.gz",
        "f.csv/inner",
    ]
    files = (
        dict.fromkeys(included + excluded, text)
        | make_part_files("c/big.csv", text[:4], text[4:])
        | {"empty.txt": ""}
    )
    landing = write_files(tmp_path / "my landing", files)
    expected = [(name, line) for name in (*included, "c/big.csv") for line in lines]
    for _ in range(2):
        assert_same_rows(
            collect_rows(jobs.load_raw_lines(warehouse, landing)), expected
        )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_merges_schemas_across_files(spark, warehouse, tmp_path, file_format):
    source_dfs = [
        make_df(spark, [(1, (1,))], a="int", deep="struct<x: int>"),
        make_df(
            spark, [("", 2, (True,))], b="string", a="int", deep="struct<y: boolean>"
        ),
        make_df(spark, [(0.5,)], c="double"),
    ]
    for df in source_dfs:
        df.write.mode("append").format(file_format).save(f"{tmp_path}/t")
    merged_df = ingest_file(warehouse, f"{tmp_path}/t", FileFormat(file_format)).select(
        "a", "b", "c", "deep.x", "deep.y"
    )
    expected = [
        (1, None, None, 1, None),
        (2, "", None, None, True),
        (None, None, 0.5, None, None),
    ]
    assert_same_rows(collect_rows(merged_df), expected)

    make_df(spark, [(2**40,)], a="bigint").write.mode("append").format(
        file_format
    ).save(f"{tmp_path}/t")
    with pytest.raises(Exception, match="(?i)merg"):
        ingest_file(warehouse, f"{tmp_path}/t", FileFormat(file_format))
    assert warehouse.read("t").count() == 3
    widened_df = read_file(
        spark, f"{tmp_path}/t", FileFormat(file_format, columns={"a": "bigint"})
    )
    assert_same_rows(collect_rows(widened_df), [(1,), (2,), (None,), (2**40,)])


def test_json_lines_reject_trailing_content_but_allow_nested_duplicate_keys(
    warehouse, tmp_path
):
    # Synthetic lines; the first two are intentionally malformed.
    malformed_lines = ['{"b":2}{"b":3}', '{"a":7} junk']
    duplicate_key_line = '{"game_id":1,"PLAYER_NAME":{"a":1,"a":2},"team_id":"2"}'
    landing = write_files(
        tmp_path, {jobs.PLAYER_FEED_FILE: "\n".join(['{"c":1}', *malformed_lines])}
    )
    assert_same_rows(
        collect_rows(jobs.infer_player_feed(warehouse, landing)),
        [(None, 1), *((line, None) for line in malformed_lines)],
    )
    write_files(landing, {jobs.PLAYER_FEED_FILE: duplicate_key_line})
    assert collect_rows(jobs.load_player_feed(warehouse, landing)) == [
        (1, None, None, '{"a":1,"a":2}', *[None] * 4)
    ]
