"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# The stage tables written since the innermost ``stages_removed`` block began; None outside any block.
_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)
# Whether Spark removes the shuffle files of a query when it ends, not only when its plan is collected as garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "innkeep", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a folder under the SQL warehouse is registered
    as the checkpoint folder.  On a cluster that warehouse must not be a local
    folder, where each machine would see only its own files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = f"{warehouse.rstrip('/')}/_innkeep_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used between the rounds of iterative jobs, so a lost executor recomputes
    from the last written table rather than from the first round.  Writing a
    table computes the plan once (an RDD checkpoint would compute it a second
    time to save it), and the read-back gives adaptive execution exact sizes.
    The shuffle files of the plan are removed once the table is written, as
    nothing reads them again.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "stage")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    if (stages := _stages.get()) is not None:
        stages.append(path)
    return spark.read.parquet(path)


@contextmanager
def stages_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``cut_lineage`` writes in this block once it ends; store the result inside it."""
    written: list[str] = []
    token = _stages.set(written)
    try:
        yield
    finally:
        _stages.reset(token)
        for path in written:
            jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
            jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
