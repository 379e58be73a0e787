"""Document collections exported as JSON, one document per line.

The document store writes typed values as objects: ids as ``{"$oid": text}``,
times as ``{"$date": text}`` and decimals as ``{"$numberDecimal": text}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructField, StructType, TimestampNTZType

ID_FIELDS = ("_id", "id")


def _wrapper(name: str, dtype: DataType) -> str | None:
    """The key under which an export writes a field's value, if it is not written plainly."""
    if isinstance(dtype, StringType) and name in ID_FIELDS:
        return "$oid"
    if isinstance(dtype, TimestampNTZType):
        return "$date"
    return "$numberDecimal" if isinstance(dtype, DecimalType) else None


def export_type(dtype: DataType, name: str = "") -> DataType:
    """The type that a value of ``dtype`` has in an export."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, export_type(f.dataType, f.name)) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(export_type(dtype.elementType))
    key = _wrapper(name, dtype)
    return StructType([StructField(key, StringType())]) if key else dtype


def _plain(value: Column, dtype: DataType, name: str = "") -> Column:
    """An exported value under its declared type; a text that is no such value gives NULL."""
    if isinstance(dtype, StructType):
        fields = F.struct(*[_plain(value[f.name], f.dataType, f.name).alias(f.name) for f in dtype.fields])
        return F.when(value.isNotNull(), fields)
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda x: _plain(x, dtype.elementType))
    key = _wrapper(name, dtype)
    if key == "$date":
        # The session is in UTC, so the wall clock is that of the exported instant.
        return value[key].try_cast("timestamp").cast(dtype)
    return value[key].try_cast(dtype) if key else value


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every line of the exported files as ``line`` and ``doc``, the document under ``schema``.

    ``doc`` is NULL for a line that is not a JSON object with an ``_id`` and an
    ``update_ts``.
    """
    parsed = spark.read.text(folder).select(
        F.col("value").alias("line"), F.from_json("value", export_type(schema)).alias("exported"))
    doc = parsed.select("line", _plain(F.col("exported"), schema).alias("doc"))
    complete = F.try_parse_json("line").isNotNull() & F.col("doc._id").isNotNull() & F.col("doc.update_ts").isNotNull()
    return doc.select("line", F.when(complete, F.col("doc")).alias("doc"))


def documents(lines: DataFrame) -> DataFrame:
    """The documents among the lines of ``read_export``."""
    return lines.where("doc is not null").select("doc.*")


def undecodable(lines: DataFrame, source_table: str) -> DataFrame:
    """``source_table, record_key, reason`` for lines that are no documents; the key is the line."""
    return (lines.where("doc is null").select(F.lit(source_table).alias("source_table"), F.col("line").alias("record_key"),
                                              F.lit("not_a_document").alias("reason")).distinct())
