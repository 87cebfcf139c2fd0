"""Session settings and the shared working folder.

Jobs that write (ledger versions, history, archives, checkpoints) need a folder
every executor can reach.  It is the one the cluster names in
``spark.checkpoint.dir``; a local session without one gets a fresh folder of its
own, a cluster session without one is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC text forms, AQE for runtime re-planning,
# splitting of skewed join partitions (a hot identifier or bucket), and no
# speculative duplicates of the side-effecting dispatch tasks.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "idledger", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and working tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Only a local-mode session without one gets a private temporary
    folder, and it is registered as the checkpoint folder too.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return str(found).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    local = tempfile.mkdtemp(prefix="idledger-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
