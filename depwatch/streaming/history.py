"""Results that depend on message order, kept exact however late messages arrive.

A stream's rows go to a log, divided by day.  Every day has a table of results,
which also says what the next day needs to know.  When rows arrive, only their
keys are computed again, from the day of their earliest row on; with rows of the
present day, that is this day alone.  No row is ever too late, and no step
holds more of a key than one day.

Every micro-batch writes new versions of the tables that it changes and then
notes which versions count, so a repeated micro-batch replaces what it had
written, and a stopped one leaves the results as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depwatch.operators.offsets import after_start
from depwatch.streaming.runner import run_available
from depwatch.streaming.store import ReadOffsets

#: (a day's rows, what the day before left or None, the day) -> the day's table.
DayFold = Callable[[DataFrame, DataFrame | None, dt.date], DataFrame]
#: A day's rows from several micro-batches -> the same rows without repeats.
Merge = Callable[[DataFrame], DataFrame]
VERSIONS = "day date, version long"


class History:
    """The log and the daily tables of one stream, for rows that have ``key`` and ``day``."""

    def __init__(self, spark, root: str, key: str, fold: DayFold, rows: T.StructType, merge: Merge | None = None):
        self.spark, self.root, self.key, self.fold, self.merge = spark, root, key, fold, merge or (lambda logged: logged)
        self.rows = T.StructType([*(f for f in rows if f.name != "day"), T.StructField("day", T.DateType())])

    def versions(self, batch_id: int) -> dict[dt.date, int]:
        """Which version of each day's table counts after a micro-batch."""
        try:
            noted = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions/batch={batch_id}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.day: r.version for r in noted.collect()}

    def day_table(self, day: dt.date, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/days/{day}/{version}")

    def _logged(self, day: dt.date, batch_id: int) -> DataFrame:
        rows = self.spark.read.schema(T.StructType([*self.rows, T.StructField("batch", T.LongType())])) \
            .option("basePath", f"{self.root}/log").parquet(f"{self.root}/log/batch=*/day={day}")
        return rows.where(F.col("batch") <= batch_id).drop("batch")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Log a micro-batch's rows and bring the tables of the days they concern up to date."""
        versions, log = self.versions(batch_id - 1), f"{self.root}/log/batch={batch_id}"
        rows.write.mode("overwrite").partitionBy("day").parquet(log)
        arrived = self.spark.read.schema(self.rows).parquet(log)
        # The log is divided by day, so its folders name the days and no row has to be read for them.
        touched = {dt.date.fromisoformat(file.rsplit("/day=", 1)[1].split("/")[0]) for file in arrived.inputFiles()}
        first = min(touched, default=dt.date.max)
        if any(day >= first for day in versions):
            changed = arrived.groupBy(self.key).agg(F.min("day").alias("since")).checkpoint()
        before = max((day for day in versions if day < first), default=None)
        for day in sorted(day for day in {*versions, *touched} if day >= first):
            left, logged = None if before is None else self.day_table(before, versions[before]), self._logged(day, batch_id)
            if day in versions:
                again = changed.where(F.col("since") <= F.lit(day)).select(F.col(self.key).alias("_changed"))
                only = lambda df, how: df.join(again, df[self.key].eqNullSafe(again["_changed"]), how)
                table = self.fold(self.merge(only(logged, "left_semi")), None if left is None else only(left, "left_semi"), day) \
                    .unionByName(only(self.day_table(day, versions[day]), "left_anti"))
            else:
                # All rows of a new day come from this micro-batch.
                table = self.fold(logged, left, day)
            table.write.mode("overwrite").parquet(f"{self.root}/days/{day}/{batch_id}")
            versions[day], before = batch_id, day
        self.spark.createDataFrame(list(versions.items()), VERSIONS).coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.root}/versions/batch={batch_id}")

    def tables(self) -> DataFrame | None:
        """The tables of all days as they count now; None before the first row."""
        try:
            batches = self.spark.read.schema(f"{VERSIONS}, batch long").parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        versions = self.versions(batches.agg(F.max("batch")).first()[0])
        return self.spark.read.parquet(*[f"{self.root}/days/{day}/{version}" for day, version in versions.items()]) if versions else None


def keep_history(messages: DataFrame, shape: Callable[[DataFrame], DataFrame], key: str, fold: DayFold, output: str,
                 checkpoint: str, name: str, once: bool = True, backlog: DataFrame | None = None,
                 merge: Merge | None = None) -> DataFrame:
    """Bring results up to date with a topic stream; returns the tables of all days.

    ``shape`` turns messages into rows with ``key`` and ``day``.  With ``once`` they
    keep topic, partition and offset, and each message is taken once; without it,
    copies of a message must not change the results: ``merge`` joins what ``shape``
    made of them in different micro-batches.  Messages in ``backlog``, the
    ranges that a subscription skips, take no part.
    """
    spark, offsets = messages.sparkSession, ReadOffsets(messages.sparkSession, checkpoint)
    nothing = shape(spark.createDataFrame([], messages.schema))
    history = History(spark, output, key, fold, nothing.schema, merge)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch if backlog is None else after_start(batch, backlog)
        history.add(offsets.new(shape(batch), batch_id) if once else shape(batch), batch_id)
        if once:
            offsets.add(batch, batch_id)

    run_available(messages.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).queryName(name))
    found = history.tables()
    return fold(nothing, None, dt.date(1970, 1, 1)) if found is None else found
