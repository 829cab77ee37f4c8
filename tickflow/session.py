"""Session helpers: building a session, UTC handling and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tickflow job relies on. Timestamps are interpreted and
# formatted in UTC; AQE re-plans joins and coalesces shuffle partitions at
# run time and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A JSON object may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tickflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All tick times are UTC instants; date parts and ISO text are UTC too.

    Also lets messages repeat a key, for sessions not made by ``build_session``."""
    for name in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(name) != SESSION_DEFAULTS[name]:
            spark.conf.set(name, SESSION_DEFAULTS[name])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (it must
    be on storage every executor can reach). Only a local-mode session without
    that setting gets a fresh folder of its own under the system temp folder.
    The folder is set once per session: Spark adds a new subfolder each time it
    is set, so setting it again would make the path grow.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder "
                    "(for example on HDFS or an object store) before running tickflow jobs")
            root = tempfile.mkdtemp(prefix="tickflow-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


_folders: dict[str, list[str]] = {}


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique path for one run of a job, below the checkpoint root.

    Writers create the folder. ``remove_job_folders`` deletes it.
    """
    path = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    _folders.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def remove_job_folders(spark: SparkSession) -> int:
    """Delete every folder that ``job_folder`` named in this application.

    Results are lazy and read their intermediate tables, so call this once the
    results have been written or collected. Returns the number of folders.
    """
    paths = _folders.pop(spark.sparkContext.applicationId, [])
    conf = spark._jsc.hadoopConfiguration()
    removed = 0
    for name in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed


def materialized(df, name: str = "stage"):
    """Cut the lineage of a DataFrame that several later branches read.

    The rows are written once as a Parquet table in a new folder below the
    checkpoint root (shared, reliable storage: a lost executor does not force
    recomputing the upstream shuffles) and every branch reads that table.
    """
    path = f"{job_folder(df.sparkSession, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
