"""State tables for ``foreachBatch`` jobs.

Some results depend on record order in ways Spark's built-in stateful
operators do not express (eager join emission, per-partition window closing,
per-record running totals that must be corrected when a record with an
earlier time arrives).  Those jobs keep their state as DataFrame tables in
the query's state folder, in two forms:

* versioned tables for small state (per-partition positions, per-key
  totals): batch ``n`` reads the newest version below ``n`` and writes
  version ``n``;
* append-only record tables for large state: batch ``n`` writes only its own
  records under ``batch=n``, partitioned by a day column, and later batches
  read back only the days they need (partition pruning), so no batch
  rewrites or rescans the whole state.

A replayed batch rewrites exactly its own version or folder, so the result is
the same however often a batch runs.  A version is deleted by the run that wrote
it once two newer ones exist; what an earlier run left stays.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class VersionedTables:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.own: dict[str, list[int]] = {}

    def _fs(self, spark: SparkSession, path: str):
        p = spark._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark._jsc.hadoopConfiguration()), p

    def _versions(self, spark: SparkSession, name: str) -> list[int]:
        fs, p = self._fs(spark, f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if n.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(n[2:]))
        return sorted(out)

    def newest(self, spark: SparkSession, name: str, before: int | None = None) -> int:
        """The number of the newest complete version (below ``before``), or -1 if there is none."""
        return max((v for v in self._versions(spark, name) if before is None or v < before), default=-1)

    def read(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        """The newest version written by a batch before ``batch_id`` (empty if none)."""
        prior = [v for v in self._versions(spark, name) if v < batch_id]
        if not prior:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.root}/{name}/v={prior[-1]}")

    def write(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write version ``batch_id`` and return it read back (cuts the lineage)."""
        spark, path = df.sparkSession, f"{self.root}/{name}/v={batch_id}"
        df.write.mode("overwrite").parquet(path)
        own = self.own.setdefault(name, [])
        if batch_id not in own:
            own.append(batch_id)
        while len(own) > 2:
            fs, old = self._fs(spark, f"{self.root}/{name}/v={own.pop(0)}")
            fs.delete(old, True)
        return spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, batch_id: int, df: DataFrame, day_column: str) -> DataFrame:
        """Write this batch's records of an append-only table, by day, in files of a sensible size; return them read back."""
        path = f"{self.root}/{name}/batch={batch_id}"
        df.hint("rebalance", day_column).write.mode("overwrite").partitionBy(day_column).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def read_appended(self, spark: SparkSession, name: str, batch_id: int, schema: StructType, day_column: str,
                      days: Collection[int]) -> DataFrame:
        """Records of the given days that batches before ``batch_id`` appended.

        ``schema`` is that of the records as they were appended.
        """
        fs, p = self._fs(spark, f"{self.root}/{name}")
        if not days or not fs.exists(p):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(StructType(schema.fields).add("batch", "long")).option("basePath", str(p)).parquet(f"{self.root}/{name}/batch=*")
        return df.filter((df["batch"] < batch_id) & df[day_column].isin(list(days))).select(*schema.names)

    def read_earlier(self, name: str, batch_id: int, batch: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
        """Appended records of the days of ``batch``, and those among them that a record of it can be a copy of.

        ``batch`` has ``day`` and ``offset``.  A copy has the time and the offset of
        its record, so files that hold only other offsets are skipped in the search
        for copies.  Before anything is appended, the batch is not read.
        """
        spark = batch.sparkSession
        fs, p = self._fs(spark, f"{self.root}/{name}")
        extent = [F.collect_set("day"), F.min("offset"), F.max("offset")]
        days, first, last = batch.select("day", "offset").agg(*extent).first() if fs.exists(p) else ([], None, None)
        earlier = self.read_appended(spark, name, batch_id, schema, "day", days)
        return earlier, earlier.filter(F.col("offset").between(first, last))
