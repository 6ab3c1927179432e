"""From raw documents to SentencePiece ids: filter, deduplicate, decontaminate, encode.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each
stage processes the full output of the previous one, and all but the last preserve the input
columns. Only ``doc_id`` and ``text`` affect the result: other columns pass through regardless of
their names or null values. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from parcelpace.llm.decontamination import drop_contaminated
from parcelpace.llm.near_duplicates import drop_near_duplicates
from parcelpace.llm.pieces import encode_pieces
from parcelpace.llm.quality import drop_low_quality_documents
from parcelpace.llm.queries import piece_model, quality_model, read_table
from parcelpace.llm.repeated_lines import drop_repeated_lines
from parcelpace.session import build_session
from parcelpace.sources.scratch import materialize, successive_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality.

    A tied vote keeps the document, and duplicate rows are kept or dropped together. Null and blank
    texts have no neighbours; they are kept unless most labelled documents are low quality.
    """
    return drop_low_quality_documents(docs, quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, and drop documents that become empty.

    A span is kept in the document with the lowest id, nulls last. Duplicate rows get the same
    edits, null texts and texts under three lines are unchanged, and ``n_chars`` is updated.
    """
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each near-duplicate cluster.

    Documents are linked when the SimHashes of their four-word shingles differ by at most four bits.
    Duplicate rows are reduced to one. Null and blank texts all hash to zero and form one cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Duplicate rows are kept or dropped together. Null texts and texts without words never match,
    in either table.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, token count, and whether the ids decode back to its text.

    All rows are kept, including duplicates. Null and empty texts have no token ids.
    """
    return encode_pieces(docs, piece_model())


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory, and cleaned up
    once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with successive_tables("kept-documents") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="folder of documents, labels and benchmark")
    parser.add_argument(
        "output", help="new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
