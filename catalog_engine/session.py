"""Spark session and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "catalog-engine",
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
    driver_memory: str = "12g",
) -> SparkSession:
    """Return a session tuned for the catalog jobs.

    ``shuffle_partitions`` is left to the cluster's setting unless given:
    adaptive execution merges small shuffle partitions but never adds more,
    so the configured count must suit the largest input (tests and a laptop
    pass a small number).

    AQE stays on so that shuffle partitions are coalesced for small inputs and
    skewed join partitions are split for large ones. Coalescing may go down
    to 128 KiB partitions: prerequisite texts and catalog blocks are small in
    bytes but expensive per byte (regular-expression cascades that multiply
    rows), so a small table still gets one partition per task slot. Large
    inputs are unaffected, since their partitions are far above the minimum.
    Kryo serializes checkpointed data (the iterative jobs checkpoint every
    round) faster and smaller than Java serialization; DataFrame shuffles
    keep Spark's own row format either way. The UI is off: the jobs are
    batch programs and need no web server. ``driver_memory`` only takes
    effect when the session starts a new JVM (local mode).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.serializer", "org.apache.spark.serializer.KryoSerializer")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in a local session (a test, a laptop) a
    private folder is created once and recorded in the session, so later
    calls agree; a cluster session without the setting is an error, since a
    machine-local folder would not survive the loss of that machine. The
    SparkContext checkpoint folder is pointed at the same place, which makes
    ``DataFrame.checkpoint()`` write there.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on storage shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="catalog-engine-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative jobs (acceptance rounds, graph closure) so the plan does
    not grow with the number of iterations and a lost executor does not force
    a recomputation from the first round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
