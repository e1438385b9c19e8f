"""Keyed-table merges expressed as joins: upsert, set append and delete.

Parquet has no MERGE, so each merge produces a whole new table version from the
old version and the batch; writing that version to a new folder makes a
retried batch an overwrite of the same folder (see ``sources.stores``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert or overwrite rows by key. Columns absent from ``updates`` keep their
    stored value; updates must hold one row per key."""
    keys = list(keys)
    supplied = [c for c in updates.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in target.columns if c not in keys])
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in supplied], F.lit(True).alias("_hit"))
    merged = t.join(u, keys, "full_outer")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in supplied:
            cols.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
        else:
            cols.append(F.col(f"_old_{c}").alias(c))
    return merged.select(*cols)


def replace_rows(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows by key (a NULL key part matches NULL); other keys stay
    as they are."""
    keys = list(keys)
    u = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(u[f"_u_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(u, cond, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def delete_rows(target: DataFrame, deletes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete by full key; an absent key is a no-op."""
    return target.join(deletes.select(*keys).distinct(), list(keys), "left_anti")


def set_union(*arrays) -> "F.Column":
    """Sorted distinct union of array columns, NULLs read as empty."""
    parts = [F.coalesce(a, F.array()) for a in arrays]
    merged = parts[0]
    for p in parts[1:]:
        merged = F.array_union(merged, p)
    return F.sort_array(F.array_distinct(merged))


def append_to_set(target: DataFrame, deltas: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Union delta elements into a set column, creating the row when absent; other
    columns of new rows are NULL. ``deltas`` holds (keys..., column) arrays and
    may repeat keys."""
    keys = list(keys)
    d = deltas.groupBy(*keys).agg(F.flatten(F.collect_list(column)).alias("_add"))
    merged = target.join(d, keys, "full_outer")
    cols = [F.col(c) for c in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c == column:
            cols.append(set_union(F.col(c), F.col("_add")).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)
