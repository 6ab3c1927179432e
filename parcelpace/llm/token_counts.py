"""Count tokens per document in flat, unindexed token files.

The files contain only little-endian token IDs, with a separator after each document. Tasks scan
blocks of each file for separators. A prefix sum over the per-block counts assigns document indices,
and fragments of documents that span blocks are then aggregated by index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.errors import TableError
from parcelpace.functions.columns import explode_variants
from parcelpace.llm.documents import text_or_empty
from parcelpace.llm.tasks import (
    bounded_slices,
    get_value_bytes,
    map_batches,
    publishing,
    read_range,
)
from parcelpace.llm.tokenizing import Vocabulary
from parcelpace.operators.joins import join_lookup, get_shuffle_partitions
from parcelpace.operators.ranking import with_running_totals
from parcelpace.sources.location import Location
from parcelpace.sources.scratch import materialize

BLOCK_TOKENS = 2**22


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: DTypeLike = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document, reading the files at ``path`` as one stream in path order.

    Returns one row per document with its zero-based ``doc_index``, ``start`` token offset,
    ``n_tokens`` (excluding the separator) and ``is_terminated`` flag. Tokens after the last
    separator form an unterminated document. A document may span any number of blocks and files.
    Two consecutive separators produce an empty document; empty files and folders produce no rows.

    Raises:
        TableError: If a file's size is not a multiple of the token ID size.
    """
    id_type = np.dtype(id_type)
    blocks = _plan_blocks(spark, path, id_type.itemsize, block_tokens)
    schema = "path string, offset long, tokens long, separators long, ends array<int>"
    scanned = map_batches(
        blocks, lambda batches: _scan(batches, separator, id_type), schema
    )
    scanned = materialize(scanned, "separators")
    sum_exprs = {
        "tokens_through": F.col("tokens"),
        "separators_through": F.col("separators"),
    }
    running_totals = with_running_totals(
        scanned.drop("ends"), ["path", "offset"], sum_exprs
    )
    indexed_blocks = running_totals.join(
        scanned.select("path", "offset", "ends"), ["path", "offset"]
    ).withColumns(
        {
            "base": F.col("tokens_through") - F.col("tokens"),
            "first_index": F.col("separators_through") - F.col("separators"),
        }
    )
    return _get_docs_within_blocks(indexed_blocks).unionByName(
        _get_docs_across_blocks(indexed_blocks)
    )


def write_flat_tokens(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, separator: int
) -> DataFrame:
    """Tokenize the documents into flat files in a new folder, without a shuffle.

    Returns each row's ``doc_id`` and the ``doc_index`` that ``count_tokens`` will assign to it.
    Null text is treated as empty, duplicate rows are all written, and other columns are ignored.
    """
    target = Location(docs.sparkSession, folder)
    target.create()
    uri = target.uri()
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    doc_texts = docs.select("doc_id", text_or_empty().alias("text"))
    positions = map_batches(
        # Sort so that every task attempt writes an identical file.
        doc_texts.sortWithinPartitions("doc_id", "text"),
        lambda batches: _write(batches, uri, broadcast_vocab.value, separator),
        f"doc_id {dict(doc_texts.dtypes)['doc_id']}, part long, place long",
    )
    written_docs = materialize(positions, "places")
    partition_totals = with_running_totals(
        written_docs.groupBy("part").count(), ["part"], {"through": F.col("count")}
    )
    doc_index = F.col("through") - F.col("count") + F.col("place")
    joined = join_lookup(
        written_docs, materialize(partition_totals, "parts"), "part", ["place"]
    )
    return joined.select("doc_id", doc_index.alias("doc_index"))


def _plan_blocks(
    spark: SparkSession, path: str, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    """List each block's ``path``, ``offset`` and ``tokens``, repartitioned for a parallel scan."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )
    if truncated_file := files.filter(F.col("length") % bytes_per_token != 0).first():
        raise TableError(f"{truncated_file.path} ends in the middle of an id")
    n_tokens = (F.col("length") / bytes_per_token).cast("long")
    offsets = F.sequence(F.lit(0), n_tokens - 1, F.lit(block_tokens))
    return (
        files.filter("length > 0")
        .withColumn("offset", F.explode(offsets))
        .withColumn("tokens", F.least(n_tokens - F.col("offset"), F.lit(block_tokens)))
        .drop("length")
        .repartition(get_shuffle_partitions(files), "path", "offset")
    )


def _scan(
    batches: Iterable[pa.RecordBatch], separator: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    bytes_per_token = id_type.itemsize
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            content = read_range(
                block["path"],
                block["offset"] * bytes_per_token,
                block["tokens"] * bytes_per_token,
            )
            doc_ends = np.flatnonzero(
                np.frombuffer(content, id_type, block["tokens"]) == separator
            )
            result = batch.slice(i, 1).append_column(
                "separators", pa.array([len(doc_ends)])
            )
            yield result.append_column("ends", pa.array([doc_ends.astype(np.int32)]))


def _get_docs_within_blocks(blocks: DataFrame) -> DataFrame:
    """Return the documents delimited by two separators in the same block."""
    n_docs = F.size("ends") - 1
    separator_pairs = F.arrays_zip(
        F.slice("ends", 1, n_docs).alias("after"),
        F.slice("ends", 2, n_docs).alias("end"),
    )
    return (
        blocks.filter(n_docs > 0)
        .select(
            "first_index", "base", F.posexplode(separator_pairs).alias("gap", "span")
        )
        .select(
            (F.col("first_index") + F.col("gap") + 1).alias("doc_index"),
            (F.col("base") + F.col("span.after") + 1).alias("start"),
            (F.col("span.end") - F.col("span.after") - 1)
            .cast("long")
            .alias("n_tokens"),
            F.lit(True).alias("is_terminated"),
        )
    )


def _get_docs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Merge the fragments before each block's first separator and after its last into documents."""
    head_size = F.try_element_at("ends", F.lit(1)).cast("long")
    tail_start = F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.lit(0))
    fragments = explode_variants(
        {
            "doc_index": F.col("first_index"),
            "start": F.col("base"),
            "n_tokens": head_size,
            "is_terminated": F.isnotnull(head_size),
        },
        {
            "doc_index": F.col("separators_through"),
            "start": F.col("base") + tail_start,
            "n_tokens": F.col("tokens") - tail_start,
            "is_terminated": F.lit(False),
        },
    )
    return (
        blocks.select(fragments)
        .groupBy("doc_index")
        .agg(
            F.min("start").alias("start"),
            F.sum("n_tokens").alias("n_tokens"),
            F.bool_or("is_terminated").alias("is_terminated"),
        )
        .filter("is_terminated OR n_tokens > 0")
    )


def _write(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    separator: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    row_count = 0
    with publishing(f"{folder}/tokens-{partition_id:09d}.bin") as file:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                file.write(
                    get_value_bytes(
                        vocabulary.pack(batch["text"][row_slice], separator)
                    )
                )
            positions = row_count + np.arange(len(batch))
            row_count += len(batch)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id),
                    "place": positions,
                }
            )
