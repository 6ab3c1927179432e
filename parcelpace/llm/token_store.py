"""A compact binary store of token IDs, sorted by document ID.

Each token ID is replaced by its corpus frequency rank, most frequent first, so common tokens need
only one data byte in ``byte_coding``. A store has the following folder layout::

    ranks.bin         rank-to-token-ID lookup table, as uint32
    shard-N.bin       concatenated frames
    index/            Parquet, one row per frame: shard, offset, size, first_doc_id, first_token

Each frame can be read independently and has the following layout::

    uint32 each       CRC-32 of the rest of the frame; document, token and data byte counts
    int64 each        document IDs; the minimum int64 value represents null
    uint32 each       token count of each document
    bytes             control bytes, followed by data bytes

All numbers are little-endian. The index is written last, so its presence marks a complete store.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.errors import TableError
from parcelpace.llm import byte_coding
from parcelpace.llm.tasks import (
    build_binary_array,
    bounded_slices,
    get_value_bytes,
    map_batches,
    lengths_to_offsets,
    compute_offsets,
    publishing,
    read_range,
)
from parcelpace.operators.joins import get_shuffle_partitions
from parcelpace.operators.ranking import with_running_totals
from parcelpace.sources.location import Location
from parcelpace.sources.scratch import materialize, materialized

FRAME_TOKENS = 2**19
_NULL_ID_SENTINEL = -(2**63)
_RANKS, _INDEX = "ranks.bin", "index"
_CHECKSUM = struct.Struct("<I")
_COUNTS = struct.Struct("<III")
_FRAME_INDEX_SCHEMA = "shard string, offset long, size long, first_doc_id long"


def write_token_store(
    tokenized: DataFrame,
    folder: str,
    id_type: DTypeLike,
    frame_tokens: int = FRAME_TOKENS,
) -> None:
    """Write ``doc_id`` and ``ids`` (packed as ``id_type``) to a token store in a new folder.

    Frequency ties are broken by token ID. Null ``ids`` are stored as an empty sequence. Documents
    are never split or truncated, regardless of length. Rows with the same ``doc_id`` are all
    stored, ordered by a hash of ``ids``, and rows with a null ``doc_id`` sort first. Other columns
    are ignored, and empty input produces an empty store.
    """
    id_type = np.dtype(id_type)
    store = Location(tokenized.sparkSession, folder)
    store.create()
    uri = store.uri()
    normalized = tokenized.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc_id"
        ),
        F.coalesce("ids", F.lit(b"")).alias("ids"),
    )
    with materialized(normalized, "tokens", compression="zstd") as tokens:
        (store / _RANKS).write_bytes(_rank_ids_by_frequency(tokens, id_type).tobytes())
        sort_keys = ["doc_id", F.xxhash64("ids")]
        frame_metadata = map_batches(
            tokens.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            lambda batches: _write_shard(batches, uri, id_type, frame_tokens),
            f"{_FRAME_INDEX_SCHEMA}, tokens long",
        )
        frames = materialize(frame_metadata, "frames")
    running_totals = with_running_totals(
        frames, ["shard", "offset"], {"through": F.col("tokens")}
    )
    index = running_totals.withColumn("first_token", F.col("through") - F.col("tokens"))
    index.drop("tokens", "through", "through_total").write.parquet(str(store / _INDEX))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` token offset, ``n_tokens`` and ``ids``.

    ``ids`` holds the original token IDs, packed as little-endian uint32. The read fails if a frame
    is corrupt.
    """
    store = Location(spark, folder)
    if not (store / _INDEX / "_SUCCESS").exists():
        raise TableError(f"{folder} holds no complete token store")
    uri = store.uri()
    index = spark.read.schema(f"{_FRAME_INDEX_SCHEMA}, first_token long").parquet(
        str(store / _INDEX)
    )
    return map_batches(
        index.repartition(get_shuffle_partitions(index), "shard", "offset"),
        lambda batches: _read_frames(batches, uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _rank_ids_by_frequency(tokens: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Return the distinct token IDs in descending order of frequency.

    The result collected to the driver is bounded by the vocabulary size.
    """

    def count_token_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for row_slice in bounded_slices(batch["ids"]):
                new_counts = np.bincount(
                    get_value_bytes(batch["ids"][row_slice]).view(id_type),
                    None,
                    len(counts),
                )
                new_counts[: len(counts)] += counts
                counts = new_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    frequencies = (
        map_batches(tokens.select("ids"), count_token_ids, "id long, uses long")
        .groupBy("id")
        .sum("uses")
    )
    ranked = sorted(frequencies.collect(), key=lambda row: (-row[1], row.id))
    return np.array([row.id for row in ranked], "<u4")


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder: str, id_type: np.dtype, frame_tokens: int
) -> Iterator[pa.RecordBatch]:
    ids_by_rank = _read_ranks(folder)
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    shard = f"shard-{TaskContext.get().partitionId():09d}.bin"
    with publishing(f"{folder}/{shard}") as file:
        for batch in batches:
            for row_slice in bounded_slices(
                batch["ids"], frame_tokens * id_type.itemsize
            ):
                doc_ids, packed_ids = (
                    batch["doc_id"][row_slice].to_numpy(),
                    batch["ids"][row_slice],
                )
                ranks = ranks_by_id.take(get_value_bytes(packed_ids).view(id_type))
                frame = _encode_frame(
                    doc_ids,
                    np.diff(compute_offsets(packed_ids)) // id_type.itemsize,
                    ranks,
                )
                entry = {"shard": shard, "offset": file.tell(), "size": len(frame)}
                file.write(frame)
                yield pa.RecordBatch.from_pylist(
                    [entry | {"first_doc_id": doc_ids[0], "tokens": len(ranks)}]
                )


def _encode_frame(doc_ids: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = byte_coding.encode(ranks)
    counts = _COUNTS.pack(len(doc_ids), len(ranks), len(data))
    body = b"".join(
        [counts, doc_ids.astype("<i8"), lengths.astype("<u4"), control, data]
    )
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def _read_frames(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    ids_by_rank = _read_ranks(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        frame = read_range(f"{folder}/{entry['shard']}", entry["offset"], entry["size"])
        checksum = frame[: _CHECKSUM.size]
        body = frame[_CHECKSUM.size :]
        if checksum != _CHECKSUM.pack(zlib.crc32(body)):
            raise TableError(
                f"{entry['shard']} is damaged after byte {entry['offset']}"
            )
        n_docs, n_tokens, _ = _COUNTS.unpack_from(body)
        section_sizes = [
            _COUNTS.size,
            8 * n_docs,
            4 * n_docs,
            byte_coding.control_byte_count(n_tokens),
        ]
        sections = np.split(np.frombuffer(body, np.uint8), np.cumsum(section_sizes))
        doc_ids, lengths, control, data = sections[1:]
        doc_ids = doc_ids.view("<i8").copy()
        offsets = lengths_to_offsets(lengths.view("<u4"))
        ids = ids_by_rank.take(byte_coding.decode(control, data, n_tokens))
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID_SENTINEL),
                "start": entry["first_token"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": build_binary_array(ids, offsets),
            }
        )


def _read_ranks(folder: str) -> np.ndarray:
    return np.frombuffer(read_range(f"{folder}/{_RANKS}"), "<u4")
