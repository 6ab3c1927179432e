"""Queries that run the operators with production settings, given a session and a table folder."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.llm.decontamination import flag_leaks
from parcelpace.llm.fingerprints import as_hex
from parcelpace.llm.main_text import extract_main_text
from parcelpace.llm.near_duplicates import find_near_duplicate_groups
from parcelpace.llm.piece_model import PieceModel
from parcelpace.llm.pieces import PIECE_MODEL, encode_pieces
from parcelpace.llm.quality import QualityModel, fit_quality_model, score_quality
from parcelpace.llm.repeated_lines import remove_repeated_lines
from parcelpace.llm.token_store import read_token_store, write_token_store
from parcelpace.llm.tokenizing import (
    WORD_VOCABULARY,
    Vocabulary,
    tokenize,
    get_vocabulary_path,
)
from parcelpace.sources.location import Location
from parcelpace.sources.scratch import new_scratch_path

EOS_ID = 1
_TASK_BYTES = 2**21
_SMALL_FILE_BYTES = 2**26


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``.

    A single small file often has one row group, which only one task can read, so it is
    repartitioned to increase parallelism.
    """
    location = Location(spark, str(folder)) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    if (
        location.is_file()
        and _TASK_BYTES < (size := location.size()) < _SMALL_FILE_BYTES
    ):
        return df.repartition(math.ceil(size / _TASK_BYTES))
    return df


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the documents in ``folder``, excluding held-out labels."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), train_labels)


def piece_model() -> PieceModel:
    """Load the SentencePiece model used to encode the corpus."""
    return PieceModel(get_vocabulary_path(PIECE_MODEL))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    encoded = encode_pieces(read_table(spark, folder, "documents"), piece_model())
    return encoded.select("doc_id", "n_pieces", "round_trips", "ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle fingerprint and its near-duplicate group's first document."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store and return each document's start offset, token count and checksum."""
    vocabulary = Vocabulary.from_file(get_vocabulary_path(WORD_VOCABULARY))
    tokenized = tokenize(read_table(spark, folder, "documents"), vocabulary, EOS_ID)
    store_path = new_scratch_path(spark, "token-store")
    write_token_store(tokenized, store_path, vocabulary.id_type)
    stored_docs = read_token_store(spark, store_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items."""
    benchmark = read_table(spark, folder, "benchmark")
    return flag_leaks(read_table(spark, folder, "documents"), benchmark)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate line sequences from each document and report the removed spans."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
