"""Incremental pulls from a database table, by the time that its rows were updated.

``database_stream`` reads a table as a stream.  Each poll takes the rows whose
update time lies in ``(cursor, poll time]``, and the poll time is the next
cursor.  The cursor is the stream's offset, so it stands in the query's
checkpoint: a query that is restarted, on whatever machine, goes on from there,
and a poll that was interrupted is repeated with the same bounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

BEFORE_ALL = dt.datetime(1, 1, 2, tzinfo=dt.timezone.utc)
FETCHED_ROWS = 10_000


@dataclass(frozen=True)
class DatabaseTable:
    """A table behind a DB-API connection, which each task opens for itself.

    ``schema`` declares the columns to read, ``updated`` names the one with the
    update time, and ``mark`` is the driver's placeholder for a parameter.
    """
    connect: Callable[[], Any]
    name: str
    schema: str
    updated: str
    mark: str = "?"

    def select(self, what: str, after: dt.datetime, until: dt.datetime) -> Iterator[tuple]:
        """Rows updated in ``(after, until]``, a few thousand at a time."""
        connection = self.connect()
        try:
            cursor = connection.cursor()
            cursor.execute(f"SELECT {what} FROM {self.name} WHERE {self.updated} > {self.mark} AND {self.updated} <= {self.mark}", (after, until))
            while rows := cursor.fetchmany(FETCHED_ROWS):
                yield from rows
        finally:
            connection.close()


@dataclass
class TimeSlice(InputPartition):
    after: dt.datetime
    until: dt.datetime
    poll: dt.datetime


class TableReader(DataSourceStreamReader):
    def __init__(self, table: DatabaseTable, columns: list[str], now: Callable[[], dt.datetime], slices: int):
        self.table, self.columns, self.now, self.slices = table, columns, now, slices

    def initialOffset(self) -> dict:
        return {"cursor": BEFORE_ALL.isoformat()}

    def latestOffset(self) -> dict:
        return {"cursor": self.now().isoformat()}

    def partitions(self, start: dict, end: dict) -> list[TimeSlice]:
        """Equal slices of the time that the new rows span, so that a first pull is shared by many tasks."""
        cursor, poll = (dt.datetime.fromisoformat(o["cursor"]) for o in (start, end))
        first, last = next(self.table.select(f"min({self.table.updated}), max({self.table.updated})", cursor, poll))
        if first is None:
            return []
        width = (last - first) / self.slices
        bounds = [cursor, *[first + width * i for i in range(1, self.slices)], poll]
        return [TimeSlice(a, b, poll) for a, b in zip(bounds, bounds[1:]) if a < b]

    def read(self, partition: TimeSlice) -> Iterator[tuple]:
        for row in self.table.select(", ".join(self.columns), partition.after, partition.until):
            yield (*row, partition.poll)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def database_stream(spark: SparkSession, table: DatabaseTable, now: Callable[[], dt.datetime] = _utc_now, slices: int = 16) -> DataFrame:
    """The table's rows as they are updated, with ``poll_ts``, the poll that took them.

    Rows without an update time are never taken.  ``now`` gives the time of a
    poll; where transactions commit some time after the update time that they
    write, let it lag behind the clock by as much.
    """
    columns = spark.createDataFrame([], table.schema).columns

    class PolledTable(DataSource):
        @classmethod
        def name(cls) -> str:
            return "polled_table"

        def schema(self) -> str:
            return f"{table.schema}, poll_ts timestamp"

        def streamReader(self, schema) -> TableReader:
            return TableReader(table, columns, now, slices)

    spark.dataSource.register(PolledTable)
    return spark.readStream.format("polled_table").load()


def poll_time_of(ts: Column, first_poll: dt.datetime, last_poll: dt.datetime) -> Column:
    """The poll that takes a row updated at ``ts``, where polls run daily at midnight UTC.

    The first poll at or after ``ts`` (the first poll for earlier rows); null
    after the last poll or for a null ``ts``.
    """
    day_us = 86_400_000_000
    # Ceiling to the next UTC midnight in epoch microseconds (independent of
    # the session time zone); a time exactly at midnight stays on it.
    us = F.unix_micros(ts)
    nxt = F.timestamp_micros((F.floor((us + F.lit(day_us - 1)) / F.lit(day_us)) * F.lit(day_us)).cast("long"))
    poll = F.greatest(nxt, F.lit(first_poll).cast("timestamp"))
    return F.when(ts.isNotNull() & (poll <= F.lit(last_poll).cast("timestamp")), poll)
