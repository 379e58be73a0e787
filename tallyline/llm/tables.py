"""Corpus tables: reading them, running Python over their texts, and writing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tallyline.session import shared_dir

# Rows handed to Python at a time: a few megabytes of text, whatever the length of single texts.
ROWS_AT_A_TIME = 512

# A word: a run of characters other than the ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This computes it once and cuts its lineage: if an executor is lost later,
    only the work since the write is repeated.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``divisor``; a null id counts as empty text."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % divisor


def map_texts(df: DataFrame, text: Column, keep: Sequence[Column],
              compute: Callable[[list], dict[str, Sequence]], added: str) -> DataFrame:
    """``keep`` columns of ``df`` beside new columns that ``compute`` derives from its texts.

    ``compute`` gets a list of texts (nulls included) and returns one sequence
    per column of the schema string ``added``. Only the kept columns and the
    text reach Python, so other columns of ``df`` cannot clash.
    """
    kept = df.select(*keep)
    fields = _parse_datatype_string(added).fields
    schema = StructType([*kept.schema.fields, *[StructField(f.name, f.dataType) for f in fields]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                values = compute(part.column(part.num_columns - 1).to_pylist())
                columns = [*part.columns[:-1],
                           *[pa.array(values[f.name], t) for f, t in zip(fields, types)]]
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return df.select(*keep, text.alias("text_for_python")).mapInArrow(run, schema)


def count_in_texts(df: DataFrame, count: Callable[[list], dict], kind: str) -> DataFrame:
    """``value`` and ``n``: the counts that ``count`` finds in lists of ``df``'s texts, added up.

    ``count`` maps values of type ``kind`` to their counts, so that each value
    is shuffled once for every few hundred texts.
    """
    def run(texts: list) -> dict:
        found = count(texts)
        # The counts of the whole list go with its first row.
        rest = [[]] * (len(texts) - 1)
        return {"values": [list(found), *rest], "counts": [list(found.values()), *rest]}

    counts = map_texts(df, F.col("text"), [], run, f"values array<{kind}>, counts array<long>")
    return (counts.select(F.explode(F.arrays_zip("values", "counts")).alias("c"))
            .groupBy(F.col("c.values").alias("value")).agg(F.sum("c.counts").alias("n")))


def keep_rows(df: DataFrame, text: str, decide: Callable[[list], Sequence[bool]]) -> DataFrame:
    """The rows of ``df``, all columns unchanged, for whose texts ``decide`` returns true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                yield part.filter(pa.array(decide(part.column(text).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
