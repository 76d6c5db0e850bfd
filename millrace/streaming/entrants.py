"""The entrant folder load as a file stream.

Each micro-batch holds whole files. Files already in the ledger (the one
given at start or the rows this stream appended) are skipped by name, so a
file name seen once is never loaded again. The batch's records are validated
exactly as in the batch load; entrants, quarantined records and ledger rows
are written to the epoch's own partition, then the epoch is committed, so a
restart neither loses nor repeats a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import ntz_lit
from millrace.operators.keys import assign_keys
from millrace.plans import entrants as en
from millrace.session import work_dir
from millrace.sources.landing import folder_stream, number_lines
from millrace.sources.tables import read_table
from millrace.streaming.state import EpochTables


class EntrantStreamProcessor:
    """``foreachBatch`` body: validate new files of the batch and load them."""

    def __init__(self, given_ledger: DataFrame, root: str, numbered: bool = True, run_ts: dt.datetime | None = None):
        self.given_ledger = given_ledger.select("filename")
        self.root = root
        self.numbered = numbered
        self.run_ts = run_ts

    def tables(self, spark: SparkSession) -> EpochTables:
        return EpochTables(spark, self.root)

    def _next(self, t: EpochTables, name: str, key: str, epoch: int) -> int:
        return t.last_key(f"max_{key}", exclude=epoch) + 1

    @staticmethod
    def _written_max(t: EpochTables, name: str, key: str, epoch: int) -> int:
        top = t.spark.read.parquet(t.epoch_path(name, epoch)).agg(F.max(key)).first()[0]
        return t.last_key(f"max_{key}", exclude=epoch) if top is None else int(top)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        t = self.tables(spark)
        ts = self.run_ts or dt.datetime.now().replace(microsecond=0)
        lines = batch if self.numbered else number_lines(batch)
        done = self.given_ledger
        ours = t.read("ledger", exclude=epoch)
        if ours is not None:
            done = done.unionByName(ours.select("filename"))
        files = en.new_files(lines, done)
        validated = en.validate_records(lines, files)
        good = assign_keys(en.accepted(validated), "corgid", ["fromfile", "line_no"],
                           start=self._next(t, "entrants", "corgid", epoch))
        bad = assign_keys(en.rejected(validated, ts), "exceptid", ["origin_file", "line_no"],
                          start=self._next(t, "quarantine", "exceptid", epoch))
        t.write("entrants", good.select(*en.ENTRANT_SCHEMA.fieldNames()), epoch)
        t.write("quarantine", bad.select(*en.QUARANTINE_SCHEMA.fieldNames()), epoch)
        ledger_rows = files.select(
            F.col("file_name").alias("filename"), ntz_lit(ts).alias("whendone")
        )
        t.write("ledger", ledger_rows, epoch)
        t.commit(
            epoch,
            max_corgid=self._written_max(t, "entrants", "corgid", epoch),
            max_exceptid=self._written_max(t, "quarantine", "exceptid", epoch),
        )

    def entrants(self, spark: SparkSession) -> DataFrame:
        df = self.tables(spark).read("entrants")
        if df is None:
            return spark.createDataFrame([], en.ENTRANT_SCHEMA).drop("line_no")
        return df.select("corgid", "corgname", "breed", "gender", "weight", "age", "fromfile")

    def quarantine(self, spark: SparkSession) -> DataFrame | None:
        return self.tables(spark).read("quarantine")

    def ledger(self, spark: SparkSession) -> DataFrame | None:
        return self.tables(spark).read("ledger")


def run_stream(stream: DataFrame, processor: EntrantStreamProcessor, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def landing_lines_stream(spark: SparkSession, source_dir: str, file_glob: str = "landing_lines*.parquet") -> DataFrame:
    """Extracted landing lines (file_name, line_no, line) arriving as Parquet files."""
    schema = read_table(spark, source_dir, "landing_lines").schema
    return spark.readStream.schema(schema).parquet(f"{source_dir}/{file_glob}")


def stream_folder_ingest(spark: SparkSession, folder: str, ledger: DataFrame, root: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None) -> EntrantStreamProcessor:
    """Load CSV files as they land in ``folder`` until none are left."""
    proc = EntrantStreamProcessor(ledger, root, numbered=False)
    run_stream(folder_stream(spark, folder, glob, max_files_per_trigger), proc, f"{root}/_checkpoint")
    return proc


def stream_entrant_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the folder load over the streamed landing lines; return the accepted entrants."""
    root = work_dir(spark, "entrant-stream")
    proc = EntrantStreamProcessor(read_table(spark, source_dir, "load_ledger"), root)
    run_stream(landing_lines_stream(spark, source_dir), proc, f"{root}/_checkpoint")
    return proc.entrants(spark).drop("corgid")
