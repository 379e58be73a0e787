"""Merges of a batch into a target table, each returning the new target.

Plain Parquet has no row-level update, so every merge computes the new rows of
the table it is given as a DataFrame; the caller writes them. That table can be
the few key buckets a batch touches (see ``buckets``). Each merge is
one shuffle: target and batch rows are unioned, grouped on the merge key, and
one row per key is picked by a priority, the same way ``MERGE`` would resolve
it. Rows that arrive without an id get the next surrogate ids in natural-key
order. Only a merge told to ``drop_absent`` deletes rows.

The batch must hold at most one row per merge key (the loaders deduplicate
first), and NULL keys never match, as with SQL unique keys: such rows stay
apart, and only rows that are equal in every column count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.keys import add_new_ids

_SRC = "_merge_src"
_PICK = "_merge_pick"
_KEEP = "_merge_keep"
_OLD = "_merge_old"
_APART = "_merge_apart"


def _finish(merged: DataFrame, target: DataFrame | None, columns: Sequence[str], order_by, id_col: str | None):
    """``columns`` of the merged rows; new ones get ids after the greatest in ``target``."""
    if id_col is None:
        return merged.select(*columns)
    if target is None:
        return add_new_ids(merged.drop(id_col), None, order_by, id_col=id_col).select(*columns)
    old = merged.where(F.col(id_col).isNotNull()).select(*columns)
    new = merged.where(F.col(id_col).isNull()).drop(id_col)
    numbered = add_new_ids(new, target, order_by, id_col=id_col)
    return old.unionByName(numbered.select(*columns))


def pick_per_key(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 batch_priority: Column, target_priority: Column | None = None,
                 keep_from_target: Sequence[str] = ("id",), order_by: Sequence[str | Column] | None = None,
                 id_col: str | None = "id", drop_absent: bool = False) -> DataFrame:
    """Union target and batch, keep the highest-priority row per key.

    Columns in ``keep_from_target`` (such as the surrogate id, or a first-seen
    time) keep the target's value whenever the key already exists; the rest
    come from the winning row. Rows new to the target get fresh ids. With
    ``drop_absent`` the batch is the whole table: keys it lacks are removed.
    """
    keys = list(keys)
    columns = list(target.columns) if target is not None else ([id_col] if id_col else []) + \
        [c for c in batch.columns if c != id_col]
    keep = [c for c in keep_from_target if c in columns and c not in keys]
    rest = [c for c in columns if c not in keys and c not in keep]
    b = batch
    if id_col and id_col not in b.columns:
        b = b.withColumn(id_col, F.lit(None).cast("long"))
    b = b.select(*columns).withColumn(_SRC, batch_priority).withColumn(_OLD, F.lit(0))
    if target is None:
        union = b
    else:
        tp = target_priority if target_priority is not None else F.lit(0)
        union = target.select(*columns).withColumn(_SRC, tp).withColumn(_OLD, F.lit(1)).unionByName(b)
    aggs = [F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(_SRC)).alias(_PICK)] if rest else []
    if keep:
        # Kept columns come from the stored row whenever there is one.
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in keep]), F.col(_OLD)).alias(_KEEP))
    aggs.append(F.min(_OLD).alias(_OLD))
    missing = F.greatest(*[F.col(c).isNull() for c in keys], F.lit(False))
    apart = F.when(missing, F.xxhash64(*[F.col(c) for c in columns if c != id_col])).alias(_APART)
    grouped = union.groupBy(*keys, apart).agg(*aggs)
    if drop_absent:
        grouped = grouped.where(F.col(_OLD) == 0)
    flat = grouped.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in rest],
                          *[F.col(f"{_KEEP}.{c}").alias(c) for c in keep])
    return _finish(flat, target, columns, order_by or keys, id_col if id_col in columns else None)


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
           keep_from_target: Sequence[str] = ("id",), order_by: Sequence[str | Column] | None = None,
           id_col: str | None = "id", drop_absent: bool = False, distinct_keys: bool = False) -> DataFrame:
    """Insert new keys; overwrite the other columns of existing keys, NULLs included.

    ``keep_from_target`` columns (the id by default) survive an update. With
    ``drop_absent``, stored keys that the batch lacks are removed. A batch known
    to have ``distinct_keys``, none of them NULL, is not grouped by key in a first load.
    """
    if target is None and distinct_keys and id_col:
        return _finish(batch, None, [id_col, *[c for c in batch.columns if c != id_col]], order_by or keys, id_col)
    return pick_per_key(target, batch, keys, F.lit(1), F.lit(0), keep_from_target, order_by, id_col, drop_absent)


def insert_if_absent(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                     order_by: Sequence[str | Column] | None = None, id_col: str | None = "id") -> DataFrame:
    """Add keys the target lacks; leave existing rows exactly as they are."""
    columns = [c for c in (target.columns if target is not None else batch.columns) if c != id_col]
    return pick_per_key(target, batch, keys, F.lit(1), F.lit(2), keep_from_target=columns + [id_col] if id_col else columns,
                        order_by=order_by, id_col=id_col)


def guarded_upsert(target: DataFrame | None, batch: DataFrame, key: str, cursor: int) -> DataFrame:
    """Insert new keys; replace a stored row only when its key is above ``cursor``.

    Rows at or below the cursor are immutable once stored, so replaying an old
    batch changes nothing. Keys are source ids; no ids are generated.
    """
    above = F.col(key) > F.lit(cursor)
    batch_priority = F.when(above, F.lit(2)).otherwise(F.lit(0))
    return pick_per_key(target, batch, [key], batch_priority, F.lit(1), keep_from_target=(), id_col=None)


def content_upsert(target: DataFrame | None, values: DataFrame, value_col: str = "data",
                   time_col: str = "fetch_ts") -> DataFrame:
    """Merge content-keyed records: one row per distinct value, first and last time seen.

    ``values`` holds one row per fetched record (canonical text and fetch time).
    A value seen again only moves ``update_ts``; a changed value is a new row.
    """
    batch = values.groupBy(value_col).agg(F.min(time_col).alias("load_ts"), F.max(time_col).alias("update_ts"))
    batch = batch.withColumn("id", F.lit(None).cast("long"))
    cols = ["id", value_col, "load_ts", "update_ts"]
    union = batch.select(*cols) if target is None else target.select(*cols).unionByName(batch.select(*cols))
    merged = union.groupBy(value_col).agg(F.max("id").alias("id"), F.min("load_ts").alias("load_ts"),
                                          F.max("update_ts").alias("update_ts"))
    return _finish(merged, target, cols, [value_col], "id")


def land_documents(target: DataFrame | None, docs: DataFrame, numbered_in: DataFrame | None = None,
                   text: Column | None = None, batch_col: str | None = None) -> DataFrame:
    """Keep the latest document per ``object_id``: greatest ``update_ts``, then greatest text.

    ``docs`` holds ``object_id, object_value, update_ts, object_doc`` rows; exact
    repeats collapse, and an older snapshot never replaces a newer stored one.
    If ``target`` is only a part of a table, ``numbered_in`` is the whole one,
    whose ids new documents continue. Only keys are sorted to number them; a new
    document's id joins it as one more row of its key, so documents move once.
    ``text`` gives a missing ``object_value`` from ``object_doc``; it is computed
    after the documents have moved. ``docs`` can be many batches told apart by
    ``batch_col``: new ids are then those that merging them in its order would give.
    """
    cols = ["id", "object_id", "object_value", "update_ts", "object_doc"]
    batch = docs.withColumn("id", F.lit(None).cast("long")).select(*cols)
    if batch_col is None:
        new, order = docs.select("object_id").distinct(), ["object_id"]
    else:
        new, order = docs.groupBy("object_id").agg(F.min(batch_col).alias(batch_col)), [batch_col, "object_id"]
    if target is not None:
        known = target.select(F.col("object_id").alias("known"))
        new = new.join(known, F.col("object_id").eqNullSafe(F.col("known")), "left_anti")
    numbered = add_new_ids(new, target if numbered_in is None else numbered_in, order).select("id", "object_id")
    union = batch.unionByName(numbered, allowMissingColumns=True)
    if target is not None:
        union = target.select(*cols).unionByName(union)
    if text is not None:
        missing = F.col("object_value").isNull() & F.col("object_doc").isNotNull()
        union = union.repartition("object_id").withColumn(
            "object_value", F.when(missing, text).otherwise(F.col("object_value")))
    latest = F.max(F.struct("update_ts", "object_value", "object_doc")).alias("w")
    return (union.groupBy("object_id").agg(latest, F.max("id").alias("id"))
            .select("id", "object_id", "w.object_value", "w.update_ts", "w.object_doc"))


def append_with_identity(target: DataFrame | None, batch: DataFrame, source_key: str = "source_id",
                         id_col: str = "id") -> DataFrame:
    """Append rows whose source key is not stored yet, under new ids in source-key order."""
    fresh = batch.dropDuplicates([source_key])
    if target is not None:
        fresh = fresh.join(target.select(source_key), source_key, "left_anti")
    numbered = add_new_ids(fresh, target, [source_key], id_col=id_col)
    if target is None:
        return numbered
    return target.unionByName(numbered.select(*target.columns))
