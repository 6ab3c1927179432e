"""Small test corpora. All texts are synthetic, including the corrupted and low-quality ones."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpace.session import create_small_dataframe
from tests.support import get_physical_plan

EDGE_CASE_TEXTS = (
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  Words ",
    "İSTANBUL ΣΊΣΥΦΟΣ straße J̌",
    "no break and more",
    "漢字かな交じり文 🐌🐌 \U0010ffff",
    "nul\x00inside\x7f",
    '<|endoftext|> "quoted" <s> </s> <0x0A>',
    "def f():\n" + " " * 37 + "return 12345\r\n",
    "=" * 70 + "a" * 33,
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_bits _blocks _document _encoded _finding _slice _word _words count document finding"
    " fingerprint hash key label row shingle span a.b"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text that mixes synthetic words with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(
            rng.choices("ba ko mi ru sen tal vo ex ly dra".split(), k=rng.randint(2, 4))
        )

    return " ".join(generate_word() for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, nulls, a very long text, a duplicate row and a duplicate ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (-5, None),
        (None, generate_prose(901, 30)),
        (None, None),
        (200, generate_prose(902, 60_000)),
        (201, generate_prose(903, 40)),
        (201, generate_prose(903, 40)),
        (202, generate_prose(904, 40)),
        (202, generate_prose(905, 40)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Build a DataFrame from (ID, text) rows, with extra columns to test for name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: Iterable[Any]) -> None:
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.findall(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def sample(sample_dir: str, table: str, *columns: str) -> list[tuple[Any, ...]]:
    """Read the given columns of a sample table without Spark."""
    records = pq.read_table(
        f"{sample_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate distinct signed 64-bit fingerprints.

    Includes a dense cluster, chains, close and borderline pairs, and singletons.
    """
    rng = random.Random(seed)

    def flip_bits(
        fingerprint: int, count: int, positions: Sequence[int] = range(64)
    ) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, count))

    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 22)
    fingerprints = [0, 2**63, 2**64 - 1]
    fingerprints += [
        flip_bits(centre, rng.randint(0, 7), variable_bits) for _ in range(500)
    ]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 12)):
            fingerprints.append(flip_bits(fingerprints[-1], rng.randint(1, 6)))
    return sorted(
        {(fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints}
    )
