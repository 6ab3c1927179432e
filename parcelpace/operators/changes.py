"""Change detection (inserts, updates and deletes) between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpace.operators.joins import join_null_safe

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key with its new values (null for deletes) and ``change`` type."""
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    old, new = F.col("_old"), F.col("_new")
    joined_df = join_null_safe(
        old_df.select(*keys, values.alias("_old")),
        new_df.select(*keys, values.alias("_new")),
        keys,
        "full",
    )
    change_type = (
        F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        *keys, "_new.*", change_type.alias("change")
    )
