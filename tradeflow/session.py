"""Session settings and the shared work folder.

Jobs that must cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``.  It is read from the session, never
invented here, so every executor sees the same shared location.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")

# Settings a clearing job wants on any cluster: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time, skewed joins are
# split, and times without a zone are read as wall clock in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    STATE_STORE[0]: STATE_STORE[1],
}

# Temporary folders of local applications, by application id.
_local_roots: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "tradeflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    An application in local mode without the setting gets a new temporary
    folder, which all its threads share.  On a cluster a missing setting raises, since
    a machine-local folder would break as soon as another executor reads it.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not root and context.master.split("[")[0] == "local":
        # A running session does not take the setting any more.
        if context.applicationId not in _local_roots:
            _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="tradeflow-")
        root = _local_roots[context.applicationId]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (HDFS, object store or a shared mount)")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tradeflow/{job}/{uuid.uuid4().hex}"
