"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, state settings.

Every streaming job here follows one pattern:

* state (seen request ids, stay rows, running aggregates) lives in Spark's
  state store under the query's checkpoint folder, with the RocksDB provider
  so it may outgrow memory;
* each micro-batch is written with ``foreachBatch`` into a folder named for
  its batch id, whole or not at all.  After a failure Spark replays the same
  batch id with the same rows, so a folder that is there already is kept and
  nothing is written twice;
* readers of the result read all batch folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.plans.storage import write_once
from innkeep.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of table ``name`` under ``base``, with its declared schema.

    The table may be one Parquet file or a folder of Parquet files; new files
    dropped into the folder arrive as new micro-batches.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, unless an earlier attempt of the same batch has."""
    write_once(df, f"{folder.rstrip('/')}/batch_id={batch_id}")  # runs the batch either way, which keeps its state


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All micro-batch outputs under ``folder`` (with their ``batch_id`` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """From update-mode outputs, the row of each key written by the highest batch id."""
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    top = updates.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("t"))
    return top.select(*keys, *[F.col(f"t.{c}").alias(c) for c in cols])


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """The batch ids that have a folder under ``folder``, in order."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))


def current_values(spark: SparkSession, out: str, keys: list[str], merge_after: int = 50) -> DataFrame:
    """The latest value of each key among the update-mode batches under ``out/updates``.

    Once ``merge_after`` batches have come since the last snapshot, the values
    are stored as a new one under ``out/snapshots``.  Later reads start from it,
    so their work follows the number of keys and not the age of the stream.
    """
    merged = _batch_ids(spark, f"{out}/snapshots")[-1:]
    new = [i for i in _batch_ids(spark, f"{out}/updates") if i > max(merged, default=-1)]
    folders = [("snapshots", i) for i in merged] + [("updates", i) for i in new]
    parts = [spark.read.option("basePath", f"{out}/{kind}").parquet(*[f"{out}/{k}/batch_id={i}" for k, i in folders if k == kind]) for kind in dict(folders)]
    latest = latest_per_key(reduce(DataFrame.unionByName, parts), keys)
    if len(new) < merge_after:
        return latest
    write_once(latest, f"{out}/snapshots/batch_id={new[-1]}")
    return spark.read.parquet(f"{out}/snapshots/batch_id={new[-1]}")


def run_to_end(writer) -> None:
    """Start a query that processes what is available now, and wait until it stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
