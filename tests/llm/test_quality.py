"""Tests for the quality classifier against held-out labels and a reference weighted k-NN vote."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelpace.llm import queries
from parcelpace.llm.quality import (
    fit_quality_model,
    drop_low_quality_documents,
    score_quality,
)
from parcelpace.session import create_small_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    sample,
)
from tests.support import assert_same_rows, get_physical_plan


def generate_low_quality_text(seed):
    """Generate synthetic spam-like text."""
    return " ".join(f"{word.upper()}!!" for word in generate_prose(seed, 60).split())


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_prose(n, 60) if n % 4 else generate_low_quality_text(n))
            for n in range(80)
        ],
    )
    return docs_df, make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(80)])


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples)


def test_predicts_held_out_labels(spark, sample_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(scores) == len(sample(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels = sample(sample_dir, "labels", "doc_id", "quality")
    for target in (0, 1):
        predictions = [
            scores[doc_id].predicted
            for doc_id, label in labels
            if label == target and scores[doc_id].held_out
        ]
        assert predictions.count(target) >= 0.9 * len(predictions) > 0


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        *(
            queries.quality_scores(spark, str(data_dir))
            for data_dir in (tmp_path, sample_dir)
        )
    )


def test_batched_scores_match_reference_weighted_vote(model):
    mixed_texts = [
        f"{generate_prose(n, n % 50)} {generate_low_quality_text(n)[: 1 + n]}"
        for n in range(600)
    ]
    scores = model.score(pa.array(mixed_texts))
    for vector, score in zip(model.embed(pa.array(mixed_texts)).astype(float), scores):
        similarities = model.vectors @ vector
        nearest = np.argsort(-similarities)[: model.neighbours]
        expected = np.average(model.labels[nearest], weights=similarities[nearest])
        assert score == pytest.approx(expected, abs=1e-4)
    assert ((scores > 0.1) & (scores < 0.9)).any()


def test_scores_all_edge_case_rows_without_shuffle(spark, model):
    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "score", F.lit("stale")
    )
    scored_df = score_quality(docs_df, model)
    rows = scored_df.collect()
    assert "Exchange" not in get_physical_plan(scored_df)
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0.75}
    assert_conflicting_columns_preserved(rows)


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_prose(500, 80)),
            (2, generate_low_quality_text(501)),
            (1, generate_prose(500, 80)),
        ],
    )
    docs_df = docs_df.withColumn("score", F.lit("mine"))
    assert_same_rows(
        drop_low_quality_documents(docs_df, model), docs_df.filter("doc_id = 1")
    )


def test_all_tied_neighbours_contribute_to_score(spark):
    docs_df = documents(spark, [(n, "the same words") for n in range(4)])
    tied_model = fit_quality_model(
        docs_df, make_labels_df(spark, enumerate([1, 0, 0, 0])), neighbours=1
    )
    assert score_quality(docs_df, tied_model).first().score == pytest.approx(0.25)


def test_ignores_invalid_labels_and_averages_conflicting_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "d"), (None, "e")]
    )
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 0), (2, None), (3, 1), (4, 7), (None, 1), (9, 1)]
    )
    assert fit_quality_model(docs_df, labels_df).labels.tolist() == [0.5, 1]


def test_max_examples_limits_training_set(examples):
    assert len(fit_quality_model(*examples, max_examples=10).vectors) == 10


def test_empty_documents_or_labels(spark, examples, model):
    assert score_quality(documents(spark, []), model).count() == 0
    untrained_model = fit_quality_model(examples[0], make_labels_df(spark, []))
    assert_same_rows(
        score_quality(examples[0], untrained_model).select("score").distinct(), [(0.5,)]
    )
