"""A paged REST API as a Spark data source.

The delivery service lists records by offset and limit. ``paged_api_scan``
turns any ``fetch(offset, limit) -> list`` function into a DataFrame through
Spark's Python data source API: the pages are dealt to partitions in runs of
consecutive pages, and each partition requests its own on an executor until its
first empty page, so pages are fetched in parallel and nothing passes through
the driver. A page
that fails raises, which fails the task and, after Spark's retries, the job:
a failed page never ends the scan as if the list were complete.

Each record comes back as JSON text with the offset of its page and its
position in the page.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

PAGE_SCHEMA = "page_offset int, position int, body string"

# Consecutive pages that a partition requests, at most, before the next partition's begin.
LONGEST_RUN = 100

Fetch = Callable[[int, int], Sequence[object]]


def _as_text(record: object) -> str:
    if isinstance(record, (bytes, bytearray)):
        return record.decode("utf-8")
    if isinstance(record, str):
        return record
    return json.dumps(record, ensure_ascii=False)


def pages_of(partition: int, partitions: int) -> Iterator[int]:
    """The numbers of the pages that a partition requests, without end; every page is one partition's.

    Runs start at one page, so that short lists are spread too, and double. In a
    long list neighbouring pages are requested by one task, which suits servers
    that read or cache their records in blocks.
    """
    start, run = 0, 1
    while True:
        yield from range(start + partition * run, start + (partition + 1) * run)
        start, run = start + partitions * run, min(2 * run, LONGEST_RUN)


def paged_source(fetch: Fetch, page_size: int = 50, partitions: int = 4):
    """A data source class reading every page of ``fetch``; register it with ``spark.dataSource.register``."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    source_name = f"paged_api_{uuid.uuid4().hex[:10]}"

    class PagedApiReader(DataSourceReader):
        def partitions(self):
            return [InputPartition(i) for i in range(partitions)]

        def read(self, partition) -> Iterator[pa.RecordBatch]:
            for page in pages_of(partition.value, partitions):
                records = [_as_text(record) for record in fetch(page * page_size, page_size)]
                if not records:
                    return
                yield pa.RecordBatch.from_pydict({
                    "page_offset": pa.array([page * page_size] * len(records), pa.int32()),
                    "position": pa.array(range(len(records)), pa.int32()), "body": pa.array(records, pa.string())})

    class PagedApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return PagedApiReader()

    return PagedApiSource


def paged_api_scan(spark: SparkSession, fetch: Fetch, page_size: int = 50, partitions: int | None = None) -> DataFrame:
    """Every record the API serves, as ``page_offset, position, body``."""
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    source = paged_source(fetch, page_size, parts)
    spark.dataSource.register(source)
    return spark.read.format(source.name()).load()


def last_loaded_offset(pages: DataFrame, page_size: int = 50) -> int:
    """The offset cursor after a scan: the page size times the number of non-empty pages."""
    n = pages.agg(F.count_distinct("page_offset")).collect()[0][0]
    return int(n) * page_size


def paged_runs_scan(runs: DataFrame, fetch: Callable[[dict, int, int], Sequence[object]],
                    page_size: int = 50) -> DataFrame:
    """Every record that the API serves in each of many load runs, beside the columns of ``runs``.

    ``fetch(run, offset, limit)`` gets a run as a dict. A run's pages are read
    in turn up to the first empty one; runs are read side by side.
    """
    schema = StructType([*runs.schema.fields, *_parse_datatype_string(PAGE_SCHEMA).fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            for run in batch.to_pylist():
                for offset in itertools.count(0, page_size):
                    page = [{**run, "page_offset": offset, "position": i, "body": _as_text(record)}
                            for i, record in enumerate(fetch(run, offset, page_size))]
                    if not page:
                        break
                    yield pa.RecordBatch.from_pylist(page, schema=arrow_schema)

    # A fixed number of tasks: runs are few rows, but each stands for many requests.
    return runs.repartition(runs.sparkSession.sparkContext.defaultParallelism).mapInArrow(read, schema)


def as_feed(pages: DataFrame, fetch_ts) -> DataFrame:
    """Scanned records as feed rows (``fetch_ts, body``), fetched at a time or at that in a column."""
    return pages.select(F.lit(fetch_ts).cast("timestamp_ntz").alias("fetch_ts"), "body")
