"""Start streaming queries. Each job stores its checkpoint and output table under one folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from oddsmith.sinks.upsert import UpsertTable

# Late rows are never dropped, so state grows without bound. RocksDB keeps it off-heap; the other
# two settings save one read per write and three state stores per join. These defaults apply only
# if the session sets none of them.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for an ``availableNow`` query (no interval) to finish, and return its table."""
        self.query.awaitTermination()
        return self.read()


def append_to_table(df: DataFrame, folder: str, interval: str | None) -> StreamJob:
    """Append a stream to ``<folder>/table``. The file sink commits every batch exactly once."""
    spark, path = df.sparkSession, f"{folder}/table"
    query = start(
        spark, df.writeStream.format("parquet").option("path", path), folder, interval
    )
    return StreamJob(query, lambda: spark.read.schema(df.schema).parquet(path))


def upsert_into_table(
    df: DataFrame,
    key: list[str],
    order: list[str],
    folder: str,
    interval: str | None,
    finish_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    schema: StructType | None = None,
) -> StreamJob:
    """Upsert each micro-batch of new or updated rows into ``<folder>/table``.

    Replaying a batch after a restart is idempotent. ``finish_batch`` applies transformations that
    streaming does not support; if it changes the columns, pass the output schema as ``schema``.
    """
    spark = df.sparkSession
    table = UpsertTable(spark, f"{folder}/table", schema or df.schema, key, order)
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(finish_batch(batch_df))
    )
    return StreamJob(start(spark, writer, folder, interval), table.read)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults unless the session sets any of them.

    A query copies the session config at startup, so the defaults can be unset right afterwards.
    """
    has_overrides = any(
        spark.conf.get(name, None) is not None for name in STATE_STORE_SETTINGS
    )
    settings = {} if has_overrides else STATE_STORE_SETTINGS
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
