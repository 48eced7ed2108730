"""Spark session setup with the recommended settings. The jobs also work with any other session."""

import tempfile
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A refresh or micro-batch generates more classes than the default 100 cache entries, forcing recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the session configured by `spark-submit`, or a local session with `local_cores` threads."""
    builder = SparkSession.builder.appName("subtide")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory for intermediate results. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="subtide-")
