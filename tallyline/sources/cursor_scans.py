"""Incremental scans of a source by an id or time cursor.

Each scan returns the rows a load should take next; the cursor filter is a
plain ``where`` so it is pushed into the Parquet (or JDBC) scan.
"""

from __future__ import annotations

import bisect
import datetime as dt
import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.keys import place_of, sorted_places


def id_cursor_batch_scan(source: DataFrame, cursor: int, limit: int, id_col: str = "id") -> DataFrame:
    """The next ``limit`` rows with an id above the cursor, in id order (a top-k, not a sort)."""
    return source.where(F.col(id_col) > F.lit(cursor)).orderBy(id_col).limit(limit)


def id_cursor_scan(source: DataFrame, cursor: int, id_col: str = "id") -> DataFrame:
    """Every row with an id above the cursor."""
    return source.where(F.col(id_col) > F.lit(cursor))


def outbox_scan(source: DataFrame) -> DataFrame:
    """The whole outbox, four columns: it is rescanned on every run."""
    return source.select("id", "event_ts", "event_type", "event_value")


def document_cursor_scan(source: DataFrame, cursor: dt.datetime,
                         time_col: str = "update_ts") -> tuple[DataFrame, dt.datetime | None]:
    """Every document after ``cursor`` and the last change time among them, ``None`` if there are none."""
    newer = source.where(F.col(time_col) > F.lit(cursor).cast("timestamp_ntz"))
    cut = newer.agg(F.max(time_col)).collect()[0][0]
    return newer.where(F.col(time_col) <= F.lit(cut).cast("timestamp_ntz")), cut


def capped_document_scan(source: DataFrame, cursor: dt.datetime, cap: int,
                         time_col: str = "update_ts") -> Iterator[tuple[DataFrame, int, dt.datetime]]:
    """The documents after ``cursor`` in batches by change time: each batch, its row count and its last change time.

    A batch takes the next ``cap`` rows and every further row tied with the last
    one, so documents sharing a change time are never split across batches. The
    documents are sorted by change time once and stored with their places, so
    finding and reading a batch costs the same however many others there are.
    """
    newer = source.where(F.col(time_col) > F.lit(cursor).cast("timestamp_ntz"))
    placed, sizes = sorted_places(newer, [time_col], "_place")
    ends = list(itertools.accumulate(n for _, n in sizes))
    taken, time = 0, F.col(time_col)
    while ends and taken < ends[-1]:
        last = min(taken + cap, ends[-1]) - 1
        part = bisect.bisect_right(ends, last)
        place = place_of(sizes[part][0], last - (ends[part] - sizes[part][1]))
        cut = placed.where(F.col("_place") == F.lit(place)).select(time_col).collect()[0][0]
        batch = placed.where((time > F.lit(cursor).cast("timestamp_ntz"))
                             & (time <= F.lit(cut).cast("timestamp_ntz"))).drop("_place")
        rows = batch.count()
        yield batch, rows, cut
        taken, cursor = taken + rows, cut
