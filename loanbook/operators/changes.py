"""Differences between two versions of a table, and a version from the one before and its differences.

Rows are first compared by key and a hash of their columns, so that only rows that differ are read in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED, DELETED, UPDATED = "inserted", "deleted", "updated"


def row_hash(columns: list[str]) -> Column:
    """96 bits of hash over ``columns``; which of them are null counts too."""
    values = [F.col(c) for c in columns] + [F.isnull(c) for c in columns]
    return F.struct(F.xxhash64(*values), F.hash(*values))


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key`` and ``change`` of every row that only one version has or that differs."""
    before, after = (t.select(F.col(key).alias(f"{side}_key"), row_hash(old.columns).alias(f"{side}_hash"))
                     for t, side in ((old, "old"), (new, "new")))
    change = F.when(F.col("old_hash").isNull(), INSERTED).when(F.col("new_hash").isNull(), DELETED) \
        .when(F.col("old_hash") != F.col("new_hash"), UPDATED)
    return before.join(after, F.col("old_key") == F.col("new_key"), "full") \
        .select(F.coalesce("old_key", "new_key").alias(key), change.alias("change")).where(F.col("change").isNotNull())


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns ``old`` into ``new``: ``key``, ``change``, ``column``, ``old_value`` and ``new_value``.

    Both tables have the same columns, and no ``key`` twice or null. There is one row for each inserted or deleted row,
    without column and values, and one for each changed value of a row that both have. Values are text, and
    differ by any character; null equals only null.
    """
    keys = changed_keys(old, new, key)
    both = keys.where(F.col("change") == UPDATED)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"o.{c}").cast("string").alias("old_value"),
                               F.col(f"n.{c}").cast("string").alias("new_value")) for c in old.columns if c != key])
    updates = both.join(old.alias("o"), key).join(new.alias("n"), key).select(key, "change", F.inline(cells)) \
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return keys.where(F.col("change") != UPDATED).unionByName(updates, allowMissingColumns=True)


def apply_changes(old: DataFrame, changes: DataFrame, inserted: DataFrame, key: str) -> DataFrame:
    """The version after ``old``: ``changes`` as :func:`table_changes` gave them, and the ``inserted`` rows in full."""
    gone = changes.where(F.col("change") == DELETED).select(key)
    updates = changes.where(F.col("change") == UPDATED).groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("column", "new_value"))).alias("updates"))
    value = {f.name: F.when(F.map_contains_key("updates", F.lit(f.name)), F.col("updates")[f.name].cast(f.dataType))
             .otherwise(F.col(f.name)).alias(f.name) for f in old.schema if f.name != key}
    kept = old.join(gone, key, "left_anti").join(updates, key, "left")
    return kept.select(*[value.get(c, F.col(c)) for c in old.columns]).unionByName(inserted.select(*old.columns))
