"""The layer store: staging, detail and mart tables as versioned Parquet folders.

A table is a folder of versions, ``<root>/<layer>/<table>/v<n>``. A write goes
to a new version and only counts once Spark's commit marker (``_SUCCESS``) is
there, so a crash mid-write leaves the previous version in place, and a
merge can read the current version while writing the next one. Reads take
the newest committed version under the table's declared schema; a table
never written reads as empty. Tables that small batches are merged into are kept
by key bucket instead, and a merge replaces buckets of the newest version.
Batches of documents can also be landed beside a version: whoever reads the table gets
them merged in, and ``merge_landed`` stores that as the next version. Paths go through Hadoop's file system API, so
the root can be any shared file system the cluster uses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from tallyline.functions.jsontext import value_as_text
from tallyline.operators.buckets import BUCKET, BUCKETS, merge_into_buckets, write_buckets
from tallyline.operators.merge import land_documents
from tallyline.operators.quality import conform_types
from tallyline.schemas import (
    DELIVERY_VALUES, LAYERS, LATEST_DELIVERIES, QUALITY_SUMMARY, QUARANTINE, RESTAURANT_DOCS, SALE_LINES, VIOLATIONS,
)

# Tables besides the 23 layer tables: quarantined rows, the log of every
# restaurant version landed (product history needs menus a later version dropped),
# and working tables a detail run decodes once and shares between its loads.
EXTRA_TABLES: dict[str, dict[str, StructType]] = {
    "quarantine": {"payloads": QUARANTINE, "ranks": VIOLATIONS["source"],
                   "source_rules": VIOLATIONS["source"], "detail_rules": VIOLATIONS["detail"],
                   "mart_rules": VIOLATIONS["mart"], "summary": QUALITY_SUMMARY},
    "log": {"restaurant_versions": RESTAURANT_DOCS},
    "work": {"delivery_values": DELIVERY_VALUES, "latest_deliveries": LATEST_DELIVERIES,
             "sale_lines": SALE_LINES},
}

# The column that orders the batches landed beside a table's version.
LANDED = "landed_batch"


class Warehouse:
    """Versioned layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, key_buckets: int = 8):
        """``key_buckets`` is how many buckets new staging tables get; a bucket should be a few files."""
        self.spark = spark
        self.key_buckets = key_buckets
        self.root = root.rstrip("/")
        self._numbers: dict[tuple[str, str], int] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    @staticmethod
    def schema(layer: str, table: str) -> StructType:
        return {**LAYERS, **EXTRA_TABLES}[layer][table]

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _version_dirs(self, layer: str, table: str) -> list[int]:
        """Every version folder of a table, committed or not, oldest first."""
        path = self._Path(self.table_dir(layer, table))
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                found.append(int(name[1:]))
        return sorted(found)

    def _newest(self, layer: str, table: str) -> int:
        """The number of the newest version folder, committed or not (0: none); the folder is listed only once."""
        v = self._numbers.get((layer, table)) or max(self._version_dirs(layer, table), default=0)
        while self._fs.exists(self._Path(self._version_dir(layer, table, v + 1))):
            v += 1
        self._numbers[layer, table] = v
        return v

    def _version_dir(self, layer: str, table: str, version: int) -> str:
        return f"{self.table_dir(layer, table)}/v{version:06d}"

    def _committed(self, layer: str, table: str, version: int) -> bool:
        marker = f"{self._version_dir(layer, table, version)}/_SUCCESS"
        return self._fs.exists(self._Path(marker))

    def _landed_dir(self, layer: str, table: str, version: int | None) -> str:
        return f"{self.table_dir(layer, table)}/landed-on-{version or 0:06d}"

    def land(self, layer: str, table: str, docs: DataFrame, batch: dt.datetime) -> None:
        """Add a batch of documents to a table at the cost of the batch alone; ``batch`` orders the batches."""
        landed = docs.withColumn(LANDED, F.lit(batch).cast("timestamp_ntz"))
        landed.write.mode("append").parquet(self._landed_dir(layer, table, self.latest(layer, table)))

    def _with_landed(self, layer: str, table: str, version: int | None, stored: DataFrame | None) -> DataFrame | None:
        """The stored rows with the batches landed on that version merged in, or ``None`` if there are none."""
        path, schema = self._landed_dir(layer, table, version), self.schema(layer, table)
        if "object_doc" not in schema.fieldNames() or not self._fs.exists(self._Path(path)):
            return None
        landed = self.spark.read.schema(StructType([*schema.fields[1:], StructField(LANDED, TimestampNTZType())])).parquet(path)
        text = value_as_text(F.col("object_doc"), schema["object_doc"].dataType)
        return land_documents(stored, landed, text=text, batch_col=LANDED)

    def merge_landed(self, layer: str, table: str) -> None:
        """Store a table with its landed batches merged in as the next version, kept by key bucket."""
        v = self.latest(layer, table)
        if self._fs.exists(self._Path(self._landed_dir(layer, table, v))):
            path = self._version_dir(layer, table, self._newest(layer, table) + 1)
            rows = conform_types(self.read(layer, table), self.schema(layer, table))
            write_buckets(rows, path, ["object_id"], self.key_buckets)

    def latest(self, layer: str, table: str) -> int | None:
        """The newest committed version, checking commit markers from the newest down."""
        for v in range(self._newest(layer, table), 0, -1):
            if self._committed(layer, table, v):
                return v
        return None

    def versions(self, layer: str, table: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        return [v for v in self._version_dirs(layer, table) if self._committed(layer, table, v)]

    def exists(self, layer: str, table: str) -> bool:
        v = self.latest(layer, table)
        return v is not None or self._fs.exists(self._Path(self._landed_dir(layer, table, v)))

    def read(self, layer: str, table: str, version: int | None = None) -> DataFrame:
        """The newest committed version (or a given one); empty under the declared schema if none."""
        schema = self.schema(layer, table)
        v = self.latest(layer, table) if version is None else version
        stored = None if v is None else self.spark.read.schema(schema).parquet(self._version_dir(layer, table, v))
        merged = self._with_landed(layer, table, v, stored) if version is None else None
        if merged is None:
            merged = self.spark.createDataFrame([], schema) if stored is None else stored
        return merged.select(*schema.fieldNames())

    def read_or_none(self, layer: str, table: str) -> DataFrame | None:
        """Like ``read``, but ``None`` for a table never written (a first load)."""
        return self.read(layer, table) if self.exists(layer, table) else None

    def write(self, layer: str, table: str, df: DataFrame) -> int:
        """Write ``df`` as the next version; returns the version number."""
        schema = self.schema(layer, table)
        v = self._newest(layer, table) + 1
        path = self._version_dir(layer, table, v)
        conform_types(df, schema).write.mode("errorifexists").parquet(path)
        return v

    def merge(self, layer: str, table: str, key: str, batch_keys: DataFrame,
              merge: Callable[[DataFrame | None, DataFrame | None], DataFrame]) -> list[int] | None:
        """Merge a batch into a table kept by buckets of ``key``, rewriting only those the batch touches.

        ``merge`` gets the stored rows of these buckets and the whole stored
        table, both ``None`` at first, and returns the buckets' new rows; it
        must keep every stored key. ``batch_keys`` has the batch's keys as its
        only column. The newest version changes in place. Returns the buckets
        rewritten, or ``None`` where the whole table was written.
        """
        self.merge_landed(layer, table)
        schema, v = self.schema(layer, table), self.latest(layer, table)
        if v is not None and self._fs.globStatus(self._Path(f"{self._version_dir(layer, table, v)}/{BUCKETS}=*")):
            path = self._version_dir(layer, table, v)
            with_buckets = [*schema.fields, *[StructField(c, IntegerType()) for c in (BUCKETS, BUCKET)]]
            placed = self.spark.read.schema(StructType(with_buckets)).parquet(path)
            whole = self.read(layer, table)
            return merge_into_buckets(placed, path, [key], batch_keys, lambda part: conform_types(merge(part, whole), schema))
        stored = self.read_or_none(layer, table)
        path = self._version_dir(layer, table, self._newest(layer, table) + 1)
        write_buckets(conform_types(merge(stored, stored), schema), path, [key], self.key_buckets)
        return None

    def create(self, layer: str, table: str) -> int:
        """Create an empty table (a first version with no rows) if it has never been written."""
        if not self.exists(layer, table):
            self.write(layer, table, self.spark.createDataFrame([], self.schema(layer, table)))
        return self.row_count(layer, table)

    def row_count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()
