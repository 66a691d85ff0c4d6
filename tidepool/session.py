"""Session and shared-folder helpers.

Jobs that write (snapshots, streaming checkpoints, landed folders) need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the helpers read it from the
session and only create a private one for a local session where it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_SETTING = "spark.tidepool.state"
#: Addresses of a live log (Kafka's bootstrap servers) and of a relational database (a JDBC URL) to deliver to.
BROKERS_SETTING = "spark.tidepool.brokers"
DATABASE_SETTING = "spark.tidepool.database"


def build_session(master: str = "local[*]", app: str = "tidepool", shuffle_partitions: int = 8,
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume: UTC clock, AQE on, UI off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint folder). Only a local
    session without one gets a fresh private folder, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) \
        or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tidepool-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root, for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str) -> str:
    """Where a streaming job keeps its checkpoint and output.

    With the setting ``spark.tidepool.state`` (a shared folder, one for each input), the job's folder in it stays the same, and
    a later run goes on where the last one stopped. Without it, each run starts anew in a fresh folder.
    """
    state = spark.conf.get(STATE_SETTING, None)
    return f"{state.rstrip('/')}/{job}" if state else fresh_folder(spark, job)
