"""Session settings and the shared work folder of jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "galley") -> SparkSession:
    """A session for local runs and tests, with the UI switched off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that land tables or keep stream checkpoints write below it, so that a lost
    executor or a restarted job finds its state again.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        # A local session runs on one machine, so a fresh folder on it is shared by all its tasks.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="galley-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """The lasting folder of ``job`` below the shared folder: a rerun finds, and replaces, what it wrote before.

    Spark keeps each session's checkpoints in a folder of its own within the one that was set, so without
    the setting that one is taken, which later sessions share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark).rsplit("/", 1)[0]
    return f"{root.rstrip('/')}/galley/{job}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/galley/{job}/{uuid.uuid4().hex}"
