"""Encoding documents with a ``tokenizers`` vocabulary into packed ids."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from parcelpace.errors import ParcelpaceError
from parcelpace.llm.documents import text_or_empty
from parcelpace.llm.tasks import (
    array_udf,
    build_binary_array,
    build_list_array,
    lengths_to_offsets,
    compute_offsets,
)
from parcelpace.llm.word_cache import WordCache, exclude_splits_within_tokens

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_VOCABULARY = "word_bpe_49k.json"
_PROBE_TEXT = "It's 12.5 km, or more;\n\n  naïve (e.g. U.S.) text:\tdone!? Yes."


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in the folder, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ParcelpaceError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder) / name


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition. It travels with the tasks, so executors need no file.

    With ``plain_specials``, a special token that is spelled out in a text is ordinary text.
    """

    definition: str
    plain_specials: bool = False

    @classmethod
    def from_file(cls, path: str | Path, plain_specials: bool = False) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"), plain_specials)

    def __reduce__(self) -> tuple[type, tuple[str, bool]]:
        return Vocabulary, (self.definition, self.plain_specials)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer

    @cached_property
    def id_type(self) -> np.dtype:
        """The narrower of the little-endian types of 16 and 32 bits that holds every id."""
        return np.dtype(
            "<u2" if max(self.tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids that the tokenizer gives each text, without adding special tokens."""
        return self._cache.encode(texts) if self._cache else self._encode_each(texts)

    def pack(self, texts: pa.Array, end_id: int) -> pa.BinaryArray:
        """The ids of each text and then ``end_id``, as the bytes of ``id_type``."""
        encoded = self.encode(texts)
        ids = encoded.flatten().to_numpy().astype(self.id_type)
        offsets = compute_offsets(encoded)
        ended = np.insert(ids, offsets[1:], self.id_type.type(end_id))
        return build_binary_array(ended, offsets + np.arange(len(offsets)))

    @cached_property
    def _cache(self) -> WordCache | None:
        """A cache, if the tokenizer drops white space and parts words from punctuation."""
        cuts = np.zeros((256, 256), bool)
        cuts[:, list(b" \t\r\n")] = True
        cuts[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
        added = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        cache = WordCache(exclude_splits_within_tokens(cuts, added), self._encode_each)
        probes = pa.array([_PROBE_TEXT, " ".join(_PROBE_TEXT.split())])
        results = (
            cache.encode(probes).to_pylist() + self._encode_each(probes).to_pylist()
        )
        return cache if all(ids == results[0] for ids in results) else None

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encoded), np.int32
        )
        return build_list_array(
            ids, lengths_to_offsets([len(encoding) for encoding in encoded])
        )


def tokenize(docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Add ``ids``: those of the whole text and then ``end_id``, packed as ``vocabulary.id_type``.

    A null or empty text gives the end id alone. Every row is encoded, repeated or not, without a
    shuffle. A column named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    pack = array_udf(
        docs.sparkSession, lambda texts: shared.value.pack(texts, end_id), "binary"
    )
    return docs.withColumn("ids", pack(text_or_empty()))
