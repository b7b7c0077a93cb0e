"""Writers: appends to a partitioned table, and streams into Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def parquet_append(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Append to the table at ``path``, one folder per value of ``partition_cols``."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def parquet_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                   partition_cols: list[str] | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with one stable checkpoint.

    The file sink commits each micro-batch exactly once through its metadata log, so a
    restart from the same checkpoint neither loses nor repeats rows. ``trigger`` is passed
    to ``DataStreamWriter.trigger`` (for example ``{"processingTime": "10 seconds"}`` or
    ``{"availableNow": True}``).
    """
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()
