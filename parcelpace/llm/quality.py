"""Score document quality with a weighted k-nearest-neighbours (k-NN) classifier.

Each text is represented as a bag of terms. Every word contributes two terms: a hash bucket and a
word form, which encodes its character classes, binned length and repetition type. Latent semantic
analysis (LSA) reduces the term counts to low-dimensional embeddings. The labelled embeddings are
broadcast, and neighbours are found by brute-force cosine similarity search.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.llm.documents import text_or_empty
from parcelpace.llm.tasks import array_udf, get_value_bytes, compute_offsets

ACCEPTANCE_THRESHOLD = 0.5

# Character classes used in word-form features. Non-ASCII characters belong to no class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_BITS = np.array(
    [
        sum(1 << i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars)
        for byte in range(256)
    ],
    np.uint8,
)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LENGTH_BIN_EDGES = (4, 20)
_FRESH, _SAME_WORD, _SAME_PHRASE = _ECHOES = range(3)
_NUM_WORD_FORMS = 2 ** len(_CHAR_CLASSES) * (len(_LENGTH_BIN_EDGES) + 1) * len(_ECHOES)
_NUM_HASH_BUCKETS = 1024
_NUM_TERMS = _NUM_WORD_FORMS + _NUM_HASH_BUCKETS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Documents scored per block, which bounds the size of the cosine similarity matrix.
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """An LSA projection and labelled embeddings. Model size is independent of corpus size."""

    term_weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's L2-normalized embedding, or a zero vector if it has no known terms."""
        return _normalize_rows(
            _apply_term_weights(term_counts(texts), self.term_weights) @ self.projection
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
        scores = np.full(
            len(texts), self.labels.mean() if len(self.labels) else ACCEPTANCE_THRESHOLD
        )
        k = min(self.neighbours, len(self.labels))
        if not k:
            return scores
        vectors = self.embed(texts)
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            similarities = vectors[block] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
            rows, neighbour_indices = np.nonzero(
                (similarities >= kth_similarity) & (similarities > 0)
            )
            weights = similarities[rows, neighbour_indices]
            weighted_votes = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(similarities)
            )
            total_weights = np.bincount(rows, weights, len(similarities))
            np.divide(
                weighted_votes,
                total_weights,
                out=scores[block],
                where=total_weights > 0,
            )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8000,
    dimensions: int = 64,
    neighbours: int = 7,
) -> QualityModel:
    """Fit the LSA projection on labelled documents and compute their embeddings.

    Null labels, labels other than 0 or 1, and labels with no matching document are ignored.
    Multiple labels for the same ``doc_id`` are averaged.

    Args:
        labels: DataFrame with ``doc_id`` and the column named by ``label_col``, where 1 means
            high quality.
        max_examples: Maximum number of training documents, sampled by the hash of ``doc_id``.
            Bounds both training memory (7 KB per example) and model size.
    """
    valid_labels = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    count_terms_udf = array_udf(docs.sparkSession, _compress_term_counts, "binary")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", count_terms_udf(text_or_empty()).alias("counts"))
        .groupBy("doc_id", "label")
        .agg(F.max("counts").alias("counts"))
    )
    counts, example_labels = _collect_examples(examples)
    idf = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1
    term_weights = np.where(counts.any(axis=0), idf, 0).astype(np.float32)
    tfidf = _apply_term_weights(counts, term_weights)
    projection = _top_singular_vectors(tfidf, dimensions)
    vectors = _normalize_rows(tfidf @ projection)
    return QualityModel(term_weights, projection, vectors, example_labels, neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label, which is 1 when ``score >= 0.5``.

    Scoring uses only the text, without truncation, and requires no shuffle. Every row is scored,
    including duplicates, and existing columns with these names are overwritten. All neighbours
    tied at rank k are included. Null or blank texts have no neighbours and fall back to the mean
    training label, or 0.5 if the model has no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = array_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
    )
    scored = docs.withColumn("score", score_udf(text_or_empty()))
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def drop_low_quality_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts as high quality, with all columns unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return score_quality(packed, model).where("predicted = 1").select("row.*")


def term_counts(texts: pa.Array) -> np.ndarray:
    """Build the document-term count matrix."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    doc_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    encoded = word_lists.flatten().filter(is_word).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    shapes, buckets = _word_shapes_and_hashes(encoded.dictionary)
    forms = shapes[word_ids] * len(_ECHOES) + _detect_repetitions(doc_indices, word_ids)
    flat_indices = np.concatenate(
        [
            doc_indices * _NUM_TERMS + forms,
            doc_indices * _NUM_TERMS + _NUM_WORD_FORMS + buckets[word_ids],
        ]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS)
    return counts.reshape(len(texts), _NUM_TERMS).astype(np.float32)


def _word_shapes_and_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = get_value_bytes(words)
    offsets = compute_offsets(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    class_masks = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[data], starts).astype(
        np.int64
    )
    shapes = class_masks * (len(_LENGTH_BIN_EDGES) + 1) + np.digitize(
        lengths, _LENGTH_BIN_EDGES
    )
    byte_positions = np.arange(len(data)) - np.repeat(starts, lengths)
    hashes = np.add.reduceat(_mix_hash(byte_positions << 8 | _LOWER_CASE[data]), starts)
    return shapes, (hashes % _NUM_HASH_BUCKETS).astype(np.int64)


def _detect_repetitions(doc_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Label words that repeat the previous word or end a trigram seen earlier in the same text."""
    doc_word_keys = doc_indices << 32 | word_ids
    hashes = _mix_hash(doc_word_keys)
    trigram_hashes = (
        hashes[:-2] * _HASH_MULTIPLIER + hashes[1:-1]
    ) * _HASH_MULTIPLIER + hashes[2:]
    repetition_types = np.full(len(word_ids), _FRESH)
    repetition_types[2:][pd.Index(trigram_hashes).duplicated()] = _SAME_PHRASE
    repetition_types[1:][doc_word_keys[1:] == doc_word_keys[:-1]] = _SAME_WORD
    return repetition_types


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for _ in range(2):
        mixed *= _HASH_MULTIPLIER
        mixed ^= mixed >> 32
    return mixed


def _compress_term_counts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.compress(counts, 1) for counts in term_counts(texts)], pa.binary()
    )


def _collect_examples(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(examples.collect(), key=lambda row: row.doc_id)
    counts = np.empty((len(rows), _NUM_TERMS), np.float32)
    for i, row in enumerate(rows):
        counts[i] = np.frombuffer(zlib.decompress(row.counts), np.float32)
    return counts, np.array([row.label for row in rows])


def _apply_term_weights(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    """Apply TF-IDF weighting in place, using square-root term frequencies.

    Word-form and hashed-word features are normalized separately so they contribute equally.
    """
    tfidf = np.sqrt(counts, out=counts)
    tfidf *= term_weights
    _normalize_rows(tfidf[:, :_NUM_WORD_FORMS])
    _normalize_rows(tfidf[:, _NUM_WORD_FORMS:])
    return tfidf


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def _top_singular_vectors(tfidf: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors from the Gram matrix of the observed terms."""
    observed_terms = np.flatnonzero(tfidf.any(axis=0))
    rank = min(dimensions, len(observed_terms), len(tfidf))
    _, eigenvectors = np.linalg.eigh(
        (tfidf.T @ tfidf)[np.ix_(observed_terms, observed_terms)]
    )
    projection = np.zeros((_NUM_TERMS, rank), np.float32)
    projection[observed_terms] = eigenvectors[:, ::-1][:, :rank]
    return projection
