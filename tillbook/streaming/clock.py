"""Stream time tracking, for jobs that must act on a deadline even if no record arrives for the affected key."""

from datetime import timedelta
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.incremental import MergeTable

_MIN_TIMESTAMP_MICROS = -(2**60)


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def add_elapsed_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add elapsed time to a timestamp. Unlike adding an interval, this ignores DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


class FeedProgress(NamedTuple):
    """The minimum (`settled`) and maximum (`latest`) of the per-feed `received_at` high-water marks."""

    settled: Column
    latest: Column


class LatestArrivals:
    """Tracks the `received_at` high-water mark of each of a job's feeds. Late records never move it backwards."""

    def __init__(self, spark: SparkSession, folder: str, feeds: int = 1):
        self._table = MergeTable(
            spark, folder, {"feed": "string"}, {"micros": ("bigint", "max(micros)")}
        )
        self._feeds = feeds

    def record(self, batch_id: int, batch: DataFrame, feed_sql: str = "''") -> None:
        """Update the high-water marks from a batch. `feed_sql` is a SQL expression identifying each row's feed."""
        self._table.merge(
            batch_id,
            batch.selectExpr(
                f"{feed_sql} AS feed", "unix_micros(received_at) AS micros"
            ),
        )

    def progress(self, before: float = inf) -> FeedProgress:
        """Return feed progress, now or before the given batch. A feed with no records is at the minimum timestamp."""
        high_water_marks = [row.micros for row in self._table.read(before).collect()]
        high_water_marks += [_MIN_TIMESTAMP_MICROS] * (
            self._feeds - len(high_water_marks)
        )
        return FeedProgress(
            *(
                F.timestamp_micros(F.lit(agg_func(high_water_marks)))
                for agg_func in (min, max)
            )
        )
