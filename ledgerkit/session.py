"""SparkSession setup for standalone use of the library. All jobs also work with an existing session."""

import re
import tempfile

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches reuse the same few hundred plan fragments; cache the generated code across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_DEFAULT_CONFIG = {
    # Workbooks and decimals cost far more to process per byte than Spark's default split sizes assume.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Repeated strings compress so well that file sizes are misleading. Broadcast based on runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}


def get_or_create_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to `config`, `spark-submit` or the cluster defaults."""
    builder = SparkSession.builder.appName("ledgerkit").config(
        map=_STARTUP_CONFIG | (config or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that every executor can reach: `spark.checkpoint.dir`.

    A cluster must name one. A session that runs in a single process and names none is given a temporary one.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerkit-"))
    return sc.getCheckpointDir()
