"""Deterministic hash-based sampling, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName
from parcelpace.operators.quantiles import with_cumulative_frequency, histogram

SEED = 42


def uniform_draw(seed: int, *id_cols: ColumnOrName) -> Column:
    """Return a uniform value strictly between 0 and 1, determined by ``seed`` and ``id_cols``."""
    high_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 12)
    return (high_bits + 0.5) / float(2**52)


def sample_exactly(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    ``keys`` uniquely identify a row, and the rows with the lowest random draws are selected. A
    plain top-k would send ``size`` rows from every partition to one task. Bucketing the draws by
    power of two first gives a cutoff that keeps at most about twice ``size`` rows, and never too
    few.
    """
    draw = uniform_draw(seed, *keys)
    log2_bucket = F.ceil(F.log2(draw))
    hist_df = with_cumulative_frequency(histogram(df, log2_bucket), bounded=True)
    cutoff_df = hist_df.filter(F.col("at_or_below") - F.col("frequency") < size).agg(
        F.max("value")
    )
    return df.filter(log2_bucket <= cutoff_df.scalar()).orderBy(draw, *keys).limit(size)
