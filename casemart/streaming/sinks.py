"""Exactly-once streaming writes to a table store, regardless of row order or job restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casemart.session import session_settings
from casemart.sources.store import Transaction, Snapshot, TableStore

# Late data is always accepted (no watermark), so state is never evicted and must be kept on disk, not on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_idempotent_stream(
    df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, and commit its writes atomically with its batch ID.

    If the job stops between that commit and Spark's own, the replayed batch is detected and not written again.
    """
    last_batch_key = f"{name}_batch"

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                write_batch(txn, batch_df)
                txn.notes[last_batch_key] = batch_id
            else:
                # A replayed batch must still be computed for the state store to advance.
                batch_df.write.format("noop").mode("append").save()

    return start_checkpointed_stream(df, store, name, write_once, every)


def start_checkpointed_stream(
    df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that keeps its checkpoint in the store.

    ``every`` is the processing-time trigger interval, such as ``"1 minute"``. If it is None, the query processes
    all available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session config at startup. User-defined settings take precedence.
    spark = df.sparkSession
    with session_settings(
        spark,
        {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        },
    ):
        return writer.start(checkpointLocation=store.folder.path(f"streams/{name}"))


def aggregate_with_new_key_flag(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running ``aggregates`` for the ``keys`` in each micro-batch; ``is_new`` marks a key's first batch.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task; partial aggregation combines them first.
    Batches are identified by a random ID, generated once per batch by a subquery, because timestamps could repeat.
    """
    random_id = F.xxhash64(F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")))
    tagged_df = df.withColumn(
        "batch_stamp",
        df.sparkSession.range(1, numPartitions=1).select(random_id).scalar(),
    )
    return tagged_df.groupBy(*keys).agg(
        F.expr("min(batch_stamp) = max(batch_stamp) AS is_new"), *aggregates
    )


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read aggregate table, stored as increments so that a micro-batch writes only the keys it updates.

    ``merge`` reduces several increments to one row per key, and is applied to the stored rows at read time.
    """

    name: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def add(self, txn: Transaction, increment: DataFrame) -> DataFrame:
        """Add an increment with one row per key, and return the stored partition that now contains it.

        Uses tiered compaction: ``fan_in`` partitions at one level are merged into one at the next level.
        This keeps the partition count low and rarely rewrites the bulk of a large table.
        """
        count = txn.notes[f"{self.name}_increments"] = (
            txn.notes.get(f"{self.name}_increments", 0) + 1
        )
        level, keys_to_compact = 0, []
        while count % self.fan_in == 0:
            keys_to_compact += [(level, slot) for slot in range(1, self.fan_in)]
            level, count = level + 1, count // self.fan_in
        df = increment.select(*self.schema.names)
        if keys_to_compact:
            df = self._merged(txn.read(self.name, keys=keys_to_compact).union(df))
        txn.drop_parts(self.name, keys_to_compact)
        return txn.replace_part(self.name, df, (level, count % self.fan_in))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the merged totals as of a snapshot."""
        df = snapshot.read(self.name, self.schema)
        return self._merged(df) if len(snapshot.folders(self.name)) > 1 else df

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df).select(*self.schema.names)


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in df.columns if c not in keys]
    )
