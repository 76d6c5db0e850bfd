"""Raw table access and table writers.

Raw inputs are one Parquet table per name in a source folder. Targets are
Parquet folders; a target written in batches keeps each batch in its own
``batch_id=`` partition so a retried batch replaces only its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.times import ntz_lit


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, spec: StructType | None = None) -> None:
    """Append rows to the table at ``path``, creating it on first write.

    With ``spec`` the rows are first cast to the declared columns in order, so
    every append has the same schema.
    """
    if spec is not None:
        df = df.select(
            *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in spec.fields]
        )
    df.write.mode("append").parquet(path)


def read_or_none(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read the Parquet table at ``path``, or None if nothing has been written there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.option("basePath", path).parquet(path)
        df.schema  # forces resolution of the path
        return df
    except AnalysisException:
        return None


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as partition ``batch_id`` of the target at ``path``.

    The partition folder is overwritten as a whole, so writing the same batch
    again after a failure replaces any partial output instead of appending to it.
    ``partition_by`` splits the batch further, for pruning on read.
    """
    writer = df.drop("batch_id").write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def batches_of_day(commits: DataFrame, day: dt.date) -> list[int]:
    """Ids of the batches committed on ``day``, from their markers (one row for each batch)."""
    start = dt.datetime.combine(day, dt.time())
    that_day = (F.col("committed_at") >= ntz_lit(start)) & (F.col("committed_at") < ntz_lit(start + dt.timedelta(days=1)))
    return [r.batch_id for r in commits.filter(that_day).select("batch_id").distinct().collect()]
