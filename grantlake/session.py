"""Session settings and shared folders.

Jobs read the shared checkpoint folder from the session
(``spark.checkpoint.dir``) and write warehouse tables under the folder the
cluster names for tables (``spark.sql.warehouse.dir``).  Neither is set
here unless it is missing, which only happens in local runs.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on any cluster size: adaptive execution
# re-plans joins from measured sizes (broadcasting only sides that turn out
# small), splits skewed join partitions and merges tiny shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app: str = "grantlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the folder already set on the context or ``spark.checkpoint.dir``.
    Only a local-mode session with neither gets a fresh local folder; on a
    cluster a missing setting is an error, since checkpoints must live in
    storage that every executor (and a restarted driver) can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="grantlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """Shared folder for this application's durable state (streams, staging)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return posixpath.join(root.rstrip("/"), "grantlake")


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    For loops: unlike a checkpoint, the table read back carries nothing of
    the plan that made it, so plans do not grow from round to round.
    """
    path = posixpath.join(shared_root(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession, raw_dir: str) -> str:
    """Default warehouse folder for a raw source: under ``spark.sql.warehouse.dir``.

    Where that is not set, Spark names a folder in the working directory of
    the program as it was at the session's start, which the executors of a
    cluster cannot reach.  Tables then go to the shared checkpoint folder.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tag = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    working_dirs = (os.getcwd(), spark._jvm.System.getProperty("user.dir"))
    unset = base.removeprefix("file:") in [posixpath.join(d, "spark-warehouse") for d in working_dirs]
    one_machine = spark.sparkContext.master.split("[")[0] == "local"
    if unset and not one_machine:
        return posixpath.join(shared_root(spark), f"wh-{tag}")
    return posixpath.join(base, "grantlake", f"wh-{tag}")
