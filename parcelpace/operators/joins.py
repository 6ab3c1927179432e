"""Skew-aware joins.

Adaptive query execution cannot split the inner side of an outer join, does not apply to stateful
streams, and only handles skew above a size threshold. These joins detect hot keys themselves, salt
the rows with those keys, and replicate the matching rows on the other side for every salt value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from parcelpace.functions.columns import (
    ColumnOrName,
    all_of,
    null_to_false,
    all_not_null,
    unique_column_name,
)

# Keys with fewer rows than this are not worth salting, regardless of their share of the table.
MIN_HOT_ROWS = 1000
BITMAP_WORDS = 2**21
_BITMAP_COARSENING_FACTOR = 8
_BUCKETS_PER_PARTITION = 16
_SALTS_PER_FULL_PARTITION = 32
_MAX_SALTS_PER_PARTITION = 8
_SALT_COL = "_slice"


def find_hot_keys(tables: Sequence[DataFrame], key: str) -> list[list[Any]]:
    """Find keys, including null, with more rows across the tables than an average partition.

    Each key is listed under the table that has the most rows for it. There are always fewer hot
    keys than shuffle partitions.
    """
    hot_stats = _compute_hot_key_stats(tables, F.col(key))
    return [
        [row.key for row in hot_stats if row.table == index]
        for index in range(len(tables))
    ]


def compute_salt_count(rows: DataFrame, key_fraction: float = 1.0) -> int:
    """Return the number of salts needed to balance a key with the given fraction of the rows."""
    salts_per_partition = min(
        _SALTS_PER_FULL_PARTITION * key_fraction, _MAX_SALTS_PER_PARTITION
    )
    return math.ceil(get_shuffle_partitions(rows) * salts_per_partition)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def duplicate_safe_salt_columns(columns: Sequence[str]) -> list[ColumnOrName]:
    """Return the columns to hash into a salt when many rows may be duplicates.

    The partition ID separates duplicates from different partitions and, unlike a random number,
    is stable across task retries.
    """
    return [*columns, F.spark_partition_id()]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[ColumnOrName],
    census: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup with few rows per key. Broadcast it if it fits, otherwise salt hot keys.

    Args:
        spread_by: Columns hashed into the salt. They should distinguish rows with the same key.
        census: DataFrame to scan for hot keys; defaults to ``rows``. Pass a stored table with the
            same keys if ``rows`` is expensive to compute. It never affects the result.
    """
    if fits_in_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, "left")
    # Hashing supports any key type. A collision with a hot key only causes unnecessary salting.
    key_hash = F.xxhash64(key)
    hot_stats = _compute_hot_key_stats([rows if census is None else census], key_hash)
    if not hot_stats:
        return rows.join(lookup, key, "left")
    salt_counts = {row.key: compute_salt_count(rows, row.share) for row in hot_stats}
    count_map = F.create_map(
        *(F.lit(x).cast("long") for pair in salt_counts.items() for x in pair)
    )
    num_salts = (
        F.when(key_hash.isin(list(salt_counts)), count_map[key_hash])
        .otherwise(1)
        .cast("int")
    )
    return join_salted(rows, lookup, key, spread_by, num_salts, "left")


def inner_join_with_prefilter(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[ColumnOrName],
    coarse: bool = False,
) -> DataFrame:
    """Run ``join_lookup`` as an inner join, for a lookup covering a small fraction of the keys."""
    flagged_lookup = lookup.withColumn("_found", F.lit(True))
    if not fits_in_broadcast(flagged_lookup):
        rows = bitmap_semi_join(rows, lookup, key, coarse)
    return (
        join_lookup(rows, flagged_lookup, key, spread_by)
        .filter("_found")
        .drop("_found")
    )


def bitmap_semi_join(
    rows: DataFrame, lookup: DataFrame, key: str, coarse: bool = False
) -> DataFrame:
    """Keep all rows whose key is in the lookup, plus a few false positives, without shuffling them.

    The lookup keys are hashed into a broadcast bitmap of at most ``BITMAP_WORDS`` words, regardless
    of key count. It loses selectivity at tens of millions of keys. A ``coarse`` bitmap has an
    eighth of the words, for plans that require the driver to build several bitmaps.
    """
    return _join_bitmap(rows, lookup, key, "left_semi", coarse)


def bitmap_anti_join(
    rows: DataFrame, lookup: DataFrame, key: str, coarse: bool = False
) -> DataFrame:
    """Return exactly the rows that ``bitmap_semi_join`` filters out."""
    return _join_bitmap(rows, lookup, key, "left_anti", coarse)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[ColumnOrName],
    slices: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join on batch or streaming DataFrames.

    ``slices`` is the number of salts: either a constant or an expression on the join key.
    """
    replicated_df = lookup.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), F.lit(slices) - 1))
    )
    salted_df = rows.withColumn(_SALT_COL, _row_salt(spread_by, slices))
    return salted_df.join(replicated_df, [key, _SALT_COL], how).drop(_SALT_COL)


def join_children(
    parents: DataFrame,
    children: Sequence[DataFrame],
    key: str,
    hot: Sequence[Sequence[Any]] | None = None,
) -> DataFrame:
    """Left-join each child table to the parents, using the same partitioning for all joins.

    Each hot key is salted in the child table where it is hot. Pass the result of ``find_hot_keys``
    as ``hot`` when it is cheaper to compute from the children's upstream tables.
    """
    hot = find_hot_keys(children, key) if hot is None else hot
    # Force a sort-merge join: broadcasting a child would put a key's entire fan-out in one task.
    children = [child.hint("merge") for child in children]
    if not any(hot):
        return reduce(
            lambda acc, child: acc.join(child, key, "left"), children, parents
        )

    is_hot = F.col(key).isin([value for hot_keys in hot for value in hot_keys])
    num_salts = compute_salt_count(parents)
    replication_salts = _replication_salts(is_hot, num_salts)
    df = parents.withColumn(_SALT_COL, F.explode(replication_salts))
    for child, hot_keys in zip(children, hot):
        is_hot_in_child = null_to_false(F.col(key).isin(list(hot_keys)))
        salts = F.when(is_hot_in_child, F.array(_SALT_COL)).otherwise(replication_salts)
        child_salt = _row_salt(duplicate_safe_salt_columns(child.columns), num_salts)
        salted_df = child.withColumns({_SALT_COL: child_salt, "_found": F.lit(True)})
        df = df.join(
            salted_df.withColumn(_SALT_COL, F.explode(salts)), [key, _SALT_COL], "left"
        )
        # A hot key has child rows, so an unmatched salt is a spare replica, not a childless parent.
        df = df.filter(all_not_null("_found") | ~is_hot_in_child).drop("_found")
    return df.drop(_SALT_COL)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join in which null keys match. Key columns appear once in the output."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    df = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how == "full":
        df = df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return df.drop(*aliases.values())


def _compute_hot_key_stats(tables: Sequence[DataFrame], key: Column) -> list[Row]:
    """Return each hot ``key``, its ``share`` of all rows and the ``table`` where it occurs most.

    Rows are first counted per hash bucket, which needs a minimal shuffle. Individual keys are
    counted only in oversized buckets, and usually there are none.
    """
    num_partitions = get_shuffle_partitions(tables[0])
    keys_df = reduce(
        DataFrame.union,
        (
            table.select(key.alias("key"), F.lit(i).alias("table"))
            for i, table in enumerate(tables)
        ),
    )
    bucket = F.pmod(F.xxhash64("key"), F.lit(num_partitions * _BUCKETS_PER_PARTITION))
    bucket_counts = dict(keys_df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    threshold = max(MIN_HOT_ROWS, total_rows / num_partitions)
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    if not hot_buckets:
        return []
    return (
        keys_df.filter(bucket.isin(hot_buckets))
        .groupBy("key", "table")
        .count()
        .groupBy("key")
        .agg(F.sum("count").alias("rows"), F.max_by("table", "count").alias("table"))
        .filter(F.col("rows") > threshold)
        .withColumn("share", F.col("rows") / total_rows)
        .collect()
    )


def _join_bitmap(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, coarse: bool
) -> DataFrame:
    num_words = BITMAP_WORDS // _BITMAP_COARSENING_FACTOR if coarse else BITMAP_WORDS
    word_index = F.expr(f"pmod(shiftright(xxhash64(`{key}`), 6), {num_words})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    bitmap_df = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(bit_mask) != 0
    )
    return rows.join(F.broadcast(bitmap_df), is_set, how)


def _row_salt(spread_by: Sequence[ColumnOrName], slices: Column | int) -> Column:
    return F.pmod(F.xxhash64(*spread_by), F.lit(slices)).cast("int")


def _replication_salts(is_hot: Column, slices: int) -> Column:
    return F.sequence(F.lit(0), F.when(is_hot, slices - 1).otherwise(0))
