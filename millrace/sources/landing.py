"""Landing folders read as numbered lines: one row per physical line of each file.

The text source splits large files across tasks and has no row index. Line
numbers are recovered without moving a file into one task: each row gets a
position id inside its task, the rows of one file split are contiguous there,
so a line's number is its offset inside its split plus the line counts of the
same file's earlier splits (one small row per split).

Only ``\\n`` ends a line, so a carriage return stays in the line, where the
record cleaning strips it like other outer white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import materialize


def file_name_of(meta_name) -> F.Column:
    """Plain file name from ``_metadata.file_name``, which is URL-encoded (``%20``)."""
    return F.url_decode(F.replace(meta_name, F.lit("+"), F.lit("%2B")))


def raw_lines(reader_df: DataFrame) -> DataFrame:
    """``value`` rows of a text read with their file name and split offset."""
    return reader_df.select(
        F.col("value").alias("line"),
        file_name_of(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` (from 1) to rows of ``raw_lines``; returns file_name, line_no, line."""
    pos = materialize(lines.withColumn("_pos", F.monotonically_increasing_id()))
    blocks = pos.groupBy("file_name", "_block").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    j = pos.join(blocks.select("file_name", "_block", "_before", "_first"), ["file_name", "_block"])
    return j.select(
        "file_name",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def folder_scan(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file of ``folder`` (optionally matching ``glob``) as numbered lines.

    Empty files have no lines and so never appear.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(raw_lines(reader.text(folder).select("value", "_metadata")))


def folder_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The files landing in ``folder`` as a stream of raw lines (number them per batch)."""
    reader = spark.readStream.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return raw_lines(reader.text(folder).select("value", "_metadata"))
