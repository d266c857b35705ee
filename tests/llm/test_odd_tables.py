"""Test every document operator and pipeline stage on edge-case rows, column name collisions and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from hashmark.llm import importance, jobs, language, quality_rules
from hashmark.llm.decontamination import find_contamination
from hashmark.llm.jaccard_join import near_duplicate_groups
from hashmark.llm.line_chunks import remove_repeated_chunks
from hashmark.llm.token_counts import count_tokens
from tests.llm.samples import (
    CLASHING_COLUMNS,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan, collect_rows


def make_benchmark(spark):
    return with_clashing_columns(
        make_df(
            spark,
            [(1, generate_text(4, 12)), (None, None)],
            item_id="bigint",
            text="string",
        )
    )


OPERATORS = {
    "jaccard_join": near_duplicate_groups,
    "token_counts": lambda docs: count_tokens(docs, [b" ", b"x", b"th"]),
    "language": lambda docs: language.identify_languages(
        docs, language.fit_language_models(docs)
    ),
    "importance": lambda docs: importance.resample(
        docs,
        importance.fit_log_ratios(
            docs, importance.sample_target_documents(docs, docs.filter("doc_id < 3"))
        ),
        0.5,
    ),
    "line_chunks": remove_repeated_chunks,
    "quality_rules": lambda docs: quality_rules.evaluate_quality(
        docs, quality_rules.fit_language_profiles(docs)
    ),
    "decontamination": lambda docs: find_contamination(
        docs, make_benchmark(docs.sparkSession)
    ),
    "mixing": jobs.planned_mix,
}
DROPPED_IDS = {
    "language_id": [5, 6, 7],
    "line_dedup": [],
    "near_duplicates": [1],
    "decontamination": [None],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_benchmark(spark).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_passthrough_columns(spark, name):
    docs = edge_case_documents(spark)
    result = OPERATORS[name](with_clashing_columns(docs))
    rows = result.collect()
    assert Counter((row.doc_id, row.source) for row in rows) == Counter(
        collect_rows(docs.select("doc_id", "source"))
    )
    assert len(set(result.columns)) == len(result.columns) and set(
        CLASHING_COLUMNS
    ) <= set(result.columns)
    assert (
        {row["dotted.name"] for row in rows} == {row.key for row in rows} == {"extra"}
    )
    first, second = (row for row in rows if row.doc_id == 1)
    assert first == second


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input(spark, name):
    assert OPERATORS[name](edge_case_documents(spark).limit(0)).collect() == []


@pytest.mark.parametrize("name", ["line_chunks", "mixing"])
def test_native_operators_use_no_python_udfs(spark, name):
    assert not any(
        keyword in physical_plan(OPERATORS[name](edge_case_documents(spark)))
        for keyword in ("Python", "Arrow")
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_columns_and_expected_rows_on_edge_case_and_empty_input(
    spark, folder, name, stage
):
    docs = with_clashing_columns(edge_case_documents(spark))
    result = stage(spark, docs, folder)
    rows = result.collect()
    if name == "source_mix":
        assert set(result.columns) == set(docs.columns)
    else:
        dropped_ids = Counter(row.doc_id for row in docs.collect()) - Counter(
            row.doc_id for row in rows
        )
        assert (result.dtypes, dropped_ids) == (docs.dtypes, Counter(DROPPED_IDS[name]))
    assert {row["dotted.name"] for row in rows} == {"extra"}
    assert stage(spark, docs.limit(0), folder).collect() == []
