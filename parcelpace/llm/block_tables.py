"""Hash tables that guarantee a shared bucket for 64-bit fingerprints within a Hamming radius.

The bits are split into ``radius + k`` blocks. Two fingerprints within the radius match on at least
``k`` blocks, so there is one table per combination of ``k`` blocks. The classic algorithm permutes
those blocks to the front and sorts; a join needs only that prefix as its key, so a bitmask selects
the blocks in place.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
_MAX_KEY_BLOCKS = 3


def build_table_masks(
    radius: int, num_fingerprints: int, bucket_size: int
) -> list[int]:
    """Return each table's key bitmask as a signed 64-bit integer.

    Key width and table count grow until the expected number of fingerprints per bucket drops to
    about ``bucket_size``. This affects only the cost of a search, not its result.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"The radius must lie between 0 and {FINGERPRINT_BITS // 2 - 1}"
        )
    for num_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        num_blocks = radius + num_key_blocks
        if num_fingerprints <= bucket_size * 2 ** (
            FINGERPRINT_BITS * num_key_blocks // num_blocks
        ):
            break
    boundaries = (FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1))
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    masks = (
        sum(key_blocks) for key_blocks in combinations(block_masks, num_key_blocks)
    )
    return [
        mask - 2**FINGERPRINT_BITS if mask >= 2 ** (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def explode_table_keys(df: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each row into one per ``table``, adding its ``key_mask`` and the masked ``key``."""
    mask_array = F.array(*(F.lit(mask).cast("long") for mask in masks))
    exploded_df = df.select("*", F.posexplode(mask_array).alias("table", "key_mask"))
    return exploded_df.withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("key_mask"))
    )
