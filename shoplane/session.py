"""Spark session settings and the shared working folder.

Jobs that cut lineage or write intermediate tables do so under the folder
the cluster names in ``spark.checkpoint.dir``.  Only a local-mode session
without that setting gets a fresh folder on the local disk, which there is
the whole cluster's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# (partition coalescing and skew-join splitting), UTC session time and
# Arrow for the few pandas UDF stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_spark(master: str = "local[*]", app: str = "shoplane", driver_memory: str = "8g", **conf: str) -> SparkSession:
    """A session with the recommended settings plus any overrides.

    ``driver_memory`` matters in local mode, where the driver's JVM is the
    whole cluster; it only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder (``spark.checkpoint.dir``)."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and spark.sparkContext.master.startswith("local"):
        # In local mode the driver's disk is the whole cluster's disk.
        found = tempfile.mkdtemp(prefix="shoplane-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return str(found).rstrip("/")


def log_dir(spark: SparkSession, name: str, root: str) -> str:
    """The lasting folder of one log of a table folder: every run appends to the same one.

    It lies directly in the configured folder, because Spark gives each
    session a checkpoint folder of its own inside that.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, root).hex}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared working folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
