"""Test the production jobs against reference SQL and labels, and the pipeline on synthetic cases."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hashmark.llm import jobs, jobs_sql
from tests.llm.samples import collect_by_id, make_documents, generate_text, split_words
from tests.support import assert_matches_sql, make_df, records


def test_near_duplicates_match_sql(spark, medium_dir):
    groups = jobs.near_duplicate_components(spark, medium_dir)
    assert_matches_sql(groups, medium_dir, jobs_sql.NEAR_DUPLICATE_COMPONENTS)


def test_contamination_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.benchmark_contamination(spark, medium_dir),
        medium_dir,
        jobs_sql.BENCHMARK_CONTAMINATION,
    )


def test_quality_counts_match_sql_and_high_quality_documents_pass(spark, medium_dir):
    evaluated = jobs.document_quality(spark, medium_dir)
    assert_matches_sql(
        evaluated.select(evaluated.columns[:7]), medium_dir, jobs_sql.QUALITY_COUNTS
    )
    labelled = evaluated.filter("NOT base_failed").join(
        jobs.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.3


def test_language_id_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = jobs.document_languages(spark, medium_dir).join(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out in collect_by_id(predictions, "held_out").items()
    )


def test_source_mix_samples_each_document_at_its_source_rate(spark, medium_dir):
    docs = records(medium_dir, "documents")
    rows = jobs.source_mix(spark, medium_dir).collect()
    sizes = {doc.doc_id: len(split_words(doc.text)) for doc in docs}
    totals = Counter()
    for doc in docs:
        totals[doc.source] += sizes[doc.doc_id]
    for row in rows:
        rate = row.target / totals[row.source]
        assert (row.size, row.source_size) == (
            sizes[row.doc_id],
            totals[row.source],
        ) and rate <= 2
        assert row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * totals.total()
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * totals.total(), rel=0.05
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    boilerplate = generate_text(50, 12 * 30)
    benchmark_text = generate_text(51, 15)
    single_line = generate_text(52, 200, line_words=200)
    texts = [generate_text(i, 120, ("north", "south")[i % 2]) for i in range(10)]
    texts += [
        "12345",
        boilerplate,
        f"{generate_text(53, 240)}\n{boilerplate}",
        boilerplate,
    ]
    texts += [
        single_line,
        f"{single_line} ther",
        f"{generate_text(54, 60)} {benchmark_text}",
    ]
    lines = generate_text(55, 12 * 40).split("\n")
    make_variant = lambda index: "\n".join(
        [*lines[:index], f"ther {lines[index]}", *lines[index + 1 :], boilerplate]
    )
    texts += [
        make_variant(3),
        make_variant(17),
        make_variant(17),
        "\n".join([*lines[:20], *map(str.title, lines[20:]), boilerplate]),
    ]
    languages = ["north", "south"] * 5 + ["north"] * 11
    make_documents(spark, texts, lang=languages).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(
        spark, [(1, benchmark_text)], item_id="bigint", text="string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copies = Counter(row.doc_id for row in rows)
    assert set(copies) == {*range(10), 11, 12, 14, 17} and set(copies.values()) == {
        1,
        2,
    }
    rows_by_id = {row.doc_id: row for row in rows}
    assert all(rows_by_id[i].text == texts[i] for i in (*range(10), 11, 14))
    assert (
        rows_by_id[12].n_chars
        == len(rows_by_id[12].text)
        < len(texts[12]) - len(boilerplate) / 2
    )
    assert rows_by_id[17].text == texts[17].removesuffix(f"\n{boilerplate}")
