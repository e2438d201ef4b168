"""Text-line sources: ``key:value`` transaction logs and raw file lines.

Lines are split the way ``String.split(":")`` does: at every colon, with empty
fields at the end dropped.  A line loads as a record when two fields remain;
the key is the first and the value the second (later fields are ignored).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.text import trim_control
from keyflow.operators.running import running_aggregate
from keyflow.streaming.io import UpsertSink


def split_key_value(line: Column, sep: str = ":") -> tuple[Column, Column, Column]:
    """(loads, key, value) columns for a ``key<sep>value`` line."""
    stripped = F.regexp_replace(line, f"(?:{re.escape(sep)})+\\z", "")
    fields = F.split(stripped, re.escape(sep), -1)
    loads = F.size(fields) >= 2
    return loads, F.get(fields, 0), F.get(fields, 1)


def reject_reason(line: Column, sep: str = ":") -> Column:
    """Why a line cannot load (null when it loads)."""
    loads, _, _ = split_key_value(line, sep)
    return (F.when(loads, F.lit(None).cast("string"))
            .when(trim_control(line) == "", "blank")
            .when(~line.contains(sep), "no separator")
            .otherwise("missing value"))


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def lines_by_range(reader, folder: str, path_glob: str) -> DataFrame:
    """Lines with their file and the byte range they were read in; Spark splits large files into ranges."""
    lines = reader.format("text").option("lineSep", "\n").option("pathGlobFilter", path_glob).load(folder)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_range"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file``, ``line_no`` (1-based) and ``line``.

    Lines are counted per range and the counts added up along the file, so that
    many tasks share a large file.  A line belongs to the range it starts in.
    """
    placed = lines.withColumn("_row", F.monotonically_increasing_id())
    numbered = running_aggregate(placed, ["file"], ["_range", "_row"], "_range", {"line_no": ("sum", F.lit(1).cast("long"))})
    return numbered.select("file", "line_no", "line")


def read_file_lines(spark: SparkSession, folder: str, path_glob: str = "*.txt") -> DataFrame:
    """The numbered lines of the text files in ``folder``; a final newline does not start a new line."""
    return number_lines(lines_by_range(spark.read, folder, path_glob))


def start_file_line_source(spark: SparkSession, folder: str, out: str, checkpoint: str, topic: str = "connect-test",
                           path_glob: str = "*.txt") -> StreamingQuery:
    """Stream new files' lines into a topic folder as keyless records.

    The checkpoint records which files were sent, so a restart does not
    re-send lines; a batch that is run again replaces its own output.
    """
    def send(batch: DataFrame, batch_id: int) -> None:
        rows = number_lines(batch).select(F.lit(topic).alias("topic"), "file", "line_no", F.lit(None).cast("string").alias("key"),
                                          strip_carriage_return(F.col("line")).alias("value"))
        UpsertSink(out)(rows, batch_id)

    lines = lines_by_range(spark.readStream, folder, path_glob)
    return lines.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
