"""Raw source tables, read from a folder of Parquet files under declared schemas."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.schemas import SOURCES
from tallyline.session import apply_session_conf

# The change-time column of each source; a cut-off keeps rows at or before it.
CHANGE_TIME = {
    "order_docs": "update_ts",
    "restaurant_docs": "update_ts",
    "user_docs": "update_ts",
    "bonus_outbox": "event_ts",
    "courier_feed": "fetch_ts",
    "delivery_feed": "fetch_ts",
}


class SourceTables:
    """The eight raw sources of one system snapshot, as ``<folder>/<name>.parquet``.

    ``cutoff`` restricts every time-stamped source to rows changed at or before
    it, which is how a past state of the sources is replayed. The filter reaches
    the Parquet scan, so row groups past the cut-off are skipped.

    ``given`` holds tables that come from elsewhere, by name: any DataFrame with
    the declared columns, such as one of Spark's JDBC reader or of
    ``document_exports.read_export``. The folder is not asked for those.
    """

    def __init__(self, spark: SparkSession, folder: str, cutoff: dt.datetime | None = None,
                 given: Mapping[str, DataFrame] | None = None):
        # Times are zone-less wall clocks; the session must be in UTC with ANSI arithmetic.
        apply_session_conf(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.cutoff = cutoff
        self.given = dict(given or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name in self.given:
            df = self.given[name].select(*SOURCES[name].fieldNames())
        else:
            df = self.spark.read.schema(SOURCES[name]).parquet(self.path(name))
        column = CHANGE_TIME.get(name)
        if self.cutoff is not None and column is not None:
            df = df.where(F.col(column) <= F.lit(self.cutoff).cast("timestamp_ntz"))
        return df

    def order_docs(self) -> DataFrame:
        return self.read("order_docs")

    def restaurant_docs(self) -> DataFrame:
        return self.read("restaurant_docs")

    def user_docs(self) -> DataFrame:
        return self.read("user_docs")

    def bonus_users(self) -> DataFrame:
        return self.read("bonus_users")

    def bonus_ranks(self) -> DataFrame:
        return self.read("bonus_ranks")

    def bonus_outbox(self) -> DataFrame:
        return self.read("bonus_outbox")

    def courier_feed(self) -> DataFrame:
        return self.read("courier_feed")

    def delivery_feed(self) -> DataFrame:
        return self.read("delivery_feed")
