"""Reading raw feeds and stored tables with declared schemas."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics.schemas import FEED_SCHEMAS


def ensure_utc(spark: SparkSession) -> None:
    """All date arithmetic assumes a UTC session; set it once per job."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def feed_path(base: str, name: str) -> str:
    """Location of a feed under a base folder (one Parquet dataset per feed)."""
    return os.path.join(base, f"{name}.parquet")


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a raw feed with its declared schema (no inference, pushdown-friendly)."""
    ensure_utc(spark)
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(base, name))


#: For a build of one period: the columns in which a feed's rows start and end, and the months that tables look back.
#: Benchmarks pool five months and compare with the month before; a feed that is not listed is read whole.
SCAN_WINDOWS = {
    "slot_schedule": ("date", "date", 1),
    "queue_job": ("date", "date", 5),
    "offqueue_job": ("date", "date", 5),
    "status_interval": ("event_ts", "next_event_ts", 0),
    "nps_response": ("case_closed_date", "case_closed_date", 0),
}
#: Feeds that may be absent: then they have no rows.
OPTIONAL_FEEDS = ("adjustment_rule",)


class Feeds:
    """Lazy accessor for the raw feeds under one folder: ``Feeds(spark, base).slot_schedule``.

    With a period, feeds are read only from the days that its tables depend on;
    ``whole`` reads all of a feed.
    """

    def __init__(self, spark: SparkSession, base: str, start: dt.date | None = None, end: dt.date | None = None):
        self.spark = spark
        self.base = base
        self.start, self.end = start, end
        ensure_utc(spark)

    def whole(self, name: str) -> DataFrame:
        if name in OPTIONAL_FEEDS:
            return optional_scan(self.spark, feed_path(self.base, name), FEED_SCHEMAS[name])
        return read_feed(self.spark, self.base, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FEED_SCHEMAS:
            raise AttributeError(name)
        feed = self.whole(name)
        if self.start is None or name not in SCAN_WINDOWS:
            return feed
        first, last, months = SCAN_WINDOWS[name]
        return period_scan(feed, first, last, self.start, self.end, months)


def period_scan(df: DataFrame, first: str, last: str, start: dt.date, end: dt.date, months_back: int = 0) -> DataFrame:
    """Rows that reach from ``first`` to ``last`` and touch the months of [start, end], or up to ``months_back`` earlier ones.

    Two more days on both sides cover night shifts, time zones and clock
    corrections. The bare columns are compared with literals, so the filter
    reaches the Parquet scan.
    """
    month = start.year * 12 + start.month - 1 - months_back
    low = dt.date(month // 12, month % 12 + 1, 1) - dt.timedelta(days=2)
    high = (end.replace(day=1) + dt.timedelta(days=32)).replace(day=1) + dt.timedelta(days=2)
    kind = df.schema[first].dataType
    return df.where((F.col(last) >= F.lit(low).cast(kind)) & (F.col(first) < F.lit(high).cast(kind)))


def optional_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that may be absent, on any storage that Spark reads: a missing path means no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
