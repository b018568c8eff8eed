"""Spark session defaults and the shared folder that jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job relies on. Times are UTC; AQE re-plans shuffles at
#: runtime (coalescing small partitions and splitting skewed join partitions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cdcweave",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their lake state under this folder, never on a
    machine-local path. It must be set by whoever starts the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        # A single-machine session has no cluster folder: use a fresh private one.
        import tempfile
        path = tempfile.mkdtemp(prefix="cdcweave-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")
