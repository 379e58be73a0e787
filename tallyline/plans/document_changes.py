"""What changed between the versions of a document, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyline.functions.jsontext import document_text, value_as_text

CHANGE_TIME = "update_ts"


def leaves(value: Column, dtype: DataType, path: Column | None = None) -> Column:
    """The parts of a document that hold no others, as an array of ``path`` and ``value``.

    The value is written as in the canonical text. An empty array counts as a
    part; filled arrays and objects appear through theirs.
    """
    def below(name: Column) -> Column:
        return name if path is None else F.concat(path, F.lit("/"), name)

    if not isinstance(dtype, (StructType, ArrayType)):
        return F.array(F.struct(path.alias("path"), value_as_text(value, dtype).alias("value")))
    if isinstance(dtype, StructType):
        parts = F.concat(*[leaves(value[f.name], f.dataType, below(F.lit(f.name))) for f in dtype.fields])
    else:
        items = F.transform(value, lambda item, i: leaves(item, dtype.elementType, below(i.cast("string"))))
        parts = F.when(F.size(value) > 0, F.flatten(items)).otherwise(
            F.array(F.struct((F.lit("") if path is None else path).alias("path"), F.lit("[]").alias("value"))))
    if path is None:
        return parts
    return F.when(value.isNull(), F.array(F.struct(path.alias("path"), F.lit("null").alias("value")))).otherwise(parts)


def field_changes(docs: DataFrame, schema: StructType) -> DataFrame:
    """One row per new version and path whose value differs from the version before.

    Returns ``object_id``, ``update_ts``, ``path``, ``old_value`` and
    ``new_value``; a path that a version lacks gives NULL. Of several texts with
    one change time only the greatest counts. The change time itself is skipped.
    """
    compared = StructType([f for f in schema.fields if f.name != CHANGE_TIME])
    row = F.struct(*[F.col(f"`{f.name}`") for f in compared.fields])
    versions = (docs.select(F.col("_id").alias("object_id"), CHANGE_TIME, document_text(schema).alias("text"),
                            leaves(row, compared).alias("parts"))
                .groupBy("object_id", CHANGE_TIME).agg(F.max_by("parts", "text").alias("parts")))
    before = F.lag("parts").over(Window.partitionBy("object_id").orderBy(CHANGE_TIME))
    changed = versions.withColumn("before", before).where(F.col("before").isNotNull()).select(
        "object_id", CHANGE_TIME, F.map_from_entries(F.array_except("before", "parts")).alias("old"),
        F.map_from_entries(F.array_except("parts", "before")).alias("new"))
    paths = F.explode(F.array_union(F.map_keys("old"), F.map_keys("new")))
    return changed.select("*", paths.alias("path")).select(
        "object_id", CHANGE_TIME, "path", F.try_element_at("old", "path").alias("old_value"),
        F.try_element_at("new", "path").alias("new_value"))
