"""Pipeline tests on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelpace.session import create_small_dataframe
from parcelpace.sources.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_prose(300, 30)
PASSAGE = "\n".join(generate_prose(seed, 20) for seed in (301, 302, 303))
CLEAN_DOCS = {
    n: f"{generate_prose(n, 40)}\n{generate_prose(n + 100, 40)}" for n in range(60)
}
LOW_QUALITY_DOCS = {
    n: generate_prose(n, 50).replace(" ", "### ") for n in range(60, 90)
}
INJECTED_DOCS = {
    90: f"{generate_prose(90, 40)}\n{PASSAGE}",
    91: f"{PASSAGE}\n{generate_prose(91, 40)}",
    92: PASSAGE,
    93: generate_prose(93, 3000),
    94: f"{generate_prose(93, 3000)} more",
    95: CLEAN_DOCS[0],
    96: f"{generate_prose(96, 200)} {BENCHMARK_ITEM} {generate_prose(97, 200)}",
}


def write_tables(spark, data_dir, rows):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
    ]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_small_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_small_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, processor):
    data_dir = write_tables(
        spark, tmp_path, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    ids = {*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS}
    removed = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        rows = {row.doc_id: row for row in docs.collect()}
        removed.append(ids - rows.keys())
        ids = set(rows)
    assert removed == [set(LOW_QUALITY_DOCS), {92}, {94, 95}, {96}, set()]
    expected = CLEAN_DOCS | {
        90: INJECTED_DOCS[90],
        91: generate_prose(91, 40),
        93: INJECTED_DOCS[93],
    }
    assert {
        doc_id: processor.decode(row.ids) for doc_id, row in rows.items()
    } == expected
    assert all(row.n_chars == len(row.text) for row in rows.values())


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("labelled"),
        (CLEAN_DOCS | LOW_QUALITY_DOCS).items(),
    )


@pytest.fixture
def kept_by(spark, labelled_dir):
    """Run a stage in isolation on rows whose extra columns are null or have conflicting names."""

    def run_stage(stage, rows):
        null_columns = {
            "lang": F.lit(None).cast("string"),
            "n_chars": F.lit(None).cast("long"),
        }
        result = stage(
            spark, documents(spark, rows).withColumns(null_columns), labelled_dir
        ).collect()
        assert_conflicting_columns_preserved(result)
        assert all(row.lang is None for row in result)
        return result

    return run_stage


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(kept_by, stage):
    assert kept_by(stage, []) == []


def test_quality_filter_keeps_blank_texts_and_classifies_duplicates_consistently(
    kept_by,
):
    valid_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, CLEAN_DOCS[0]),
        (4, CLEAN_DOCS[1]),
        (4, CLEAN_DOCS[1]),
    ]
    low_quality_rows = [
        (None, LOW_QUALITY_DOCS[60]),
        (5, LOW_QUALITY_DOCS[61]),
        (5, LOW_QUALITY_DOCS[61]),
    ]
    result = kept_by(corpus_pipeline.filter_by_quality, valid_rows + low_quality_rows)
    assert_same_rows([row[:2] for row in result], valid_rows)


def test_line_dedup_preserves_edge_case_rows_and_updates_n_chars_when_modified(kept_by):
    rows = [*make_edge_case_rows(), (1, PASSAGE)]
    result = kept_by(
        corpus_pipeline.deduplicate_lines, [*rows, (None, f"own\n{PASSAGE}")]
    )
    expected = [(*row, None) for row in rows] + [(None, "own", 3)]
    assert_same_rows([(*row[:2], row.n_chars) for row in result], expected)


def test_near_dedup_deduplicates_blank_texts_and_identical_rows(kept_by):
    originals = [
        (1, None),
        (4, CLEAN_DOCS[0]),
        (None, CLEAN_DOCS[1]),
        (5, generate_prose(5, 60_000)),
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (None, None),
        (4, CLEAN_DOCS[0]),
        (None, CLEAN_DOCS[0]),
    ]
    result = kept_by(corpus_pipeline.deduplicate_documents, duplicates + originals)
    assert_same_rows([row[:2] for row in result], originals)


def test_decontamination_drops_null_id_and_duplicate_leaks_but_keeps_edge_case_rows(
    kept_by,
):
    leaks = [
        (None, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, f"{generate_prose(2, 60_000)} {BENCHMARK_ITEM}"),
    ]
    result = kept_by(corpus_pipeline.decontaminate, make_edge_case_rows() + leaks)
    assert_same_rows([row[:2] for row in result], make_edge_case_rows())


def test_encoding_preserves_edge_case_rows(kept_by, processor):
    result = kept_by(corpus_pipeline.encode, make_edge_case_rows())
    assert_same_rows([row[:2] for row in result], make_edge_case_rows())
    assert all(row.ids == processor.encode(row.text or "") for row in result)


@pytest.mark.parametrize(
    "rows", [[], [*CLEAN_DOCS.items(), *make_edge_case_rows()]], ids=["empty", "odd"]
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).collect()
    assert {row[:2] for row in result} >= {
        row for row in rows if len(row[1] or "") > 200
    }
    assert len({row[:2] for row in result}) == len(result)
    assert all(row.round_trips for row in result)
    assert_conflicting_columns_preserved(result)
