"""Session helpers: a local session for development and shared-folder lookups."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  scratch: str | None = None, app_name: str = "pointcount") -> SparkSession:
    """Build (or get) a local session with settings suited to small development runs.

    On a cluster, create the session with the cluster's own settings instead; the
    library reads `spark.checkpoint.dir` and the catalog's warehouse from it, and
    changes only what `compile_wide_rows` says.
    """
    scratch = scratch or tempfile.mkdtemp(prefix="pointcount-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark split up generated methods that are too long for the JVM to compile.

    The JVM only interprets methods above 8,000 bytes, which is many times slower, and plans over
    all columns of a detection have longer ones. A lower limit of the session stays.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(setting, "65535")) > 8000:
        spark.conf.set(setting, "8000")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by `spark.checkpoint.dir`.

    The folder comes from the session. Only when the setting is absent in a local
    run is a fresh folder created under the system temporary directory; a cluster
    session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="pointcount-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a working folder that this run created with `shared_work_dir`.

    Only paths under the shared checkpoint folder are accepted, so a path that came
    from elsewhere is never removed.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    if not path.startswith(base + "/"):
        raise ValueError(f"{path} is not a working folder under {base}")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
