"""Session helpers: a local session for tests and scripts, and the shared folder.

Materialized intermediate tables (the split, effect tables, written outputs)
go to the folder named by ``spark.checkpoint.dir``. On a cluster that setting
must name shared storage; only a local-mode session without the setting gets
a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "starcast.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "starcast") -> SparkSession:
    """A local-mode session tuned for small data: few shuffle partitions, AQE on, UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, creating a private one only in local mode."""
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="starcast-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fresh folder for the tables one run makes from a data folder.

    It lies under ``starcast.output.dir`` if set, else under the shared folder,
    in a folder for the data and the result. Names start with the UTC time, so
    the last one holds the current tables: a rerun takes the place of earlier
    ones without adding to them, and tables still being read stay as they are.
    """
    root = spark.conf.get(OUTPUT_KEY, None) or os.path.join(shared_dir(spark), "tables")
    source = f"{os.path.basename(data_dir.rstrip('/'))}-{hashlib.sha256(data_dir.encode()).hexdigest()[:8]}"
    return os.path.join(root, source, name, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{run_token()}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a cache or a local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a Parquet table in the shared folder.

    For tables as long as the data: it takes a fraction of a checkpoint's space,
    and later steps read only the columns they need.
    """
    path = f"{shared_dir(df.sparkSession)}/stage-{run_token()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return its row count, observed in the same job."""
    shared_dir(df.sparkSession)
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    return out, int(obs.get["rows"])


def run_token() -> str:
    """A fresh name for one run's private scratch data."""
    return uuid.uuid4().hex[:12]
