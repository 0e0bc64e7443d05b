"""Session settings and the shared scratch folder.

Jobs that must cut lineage write an intermediate table under the folder
the cluster names in ``spark.checkpoint.dir``; every executor and the
driver can read it, so a lost executor never forces a recomputation
from the raw exports.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "civiclean",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs expect: UTC, AQE, no web UI.

    Without ``master`` the session takes the one its launcher (for example
    ``spark-submit``) gives it. ``shuffle_partitions`` should suit the data
    (a few hundred MB per partition); when omitted, the cluster's setting
    stands and AQE coalesces small partitions.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Taken from ``spark.checkpoint.dir``. A local-mode session without one
    gets a fresh temporary folder (local mode is a single machine); on a
    cluster the setting is required, since a machine-local folder would not
    be visible to other executors.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="civiclean-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the scratch root."""
    return f"{scratch_root(spark)}/civiclean/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the scratch folder and read it back.

    This cuts the lineage: later reads, and retries after a lost executor,
    start from the written table instead of re-running the plan. A table that
    nothing reads any more can go with ``discard``.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.scratch_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned in this run.

    Plans built on such a table can't run afterwards.
    """
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table.scratch_path)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
