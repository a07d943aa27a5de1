"""Spark session settings and the shared work folder.

Jobs that cut lineage or keep streaming progress need a folder every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; the
library reads that setting and only invents a folder of its own when the
session runs in local mode and nothing is configured (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings every clinicflow job relies on: UTC calendar days, adaptive
# execution (partition coalescing and skew-join splitting) and Arrow for the
# few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # let Spark remove the checkpoint files of datasets no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_conf(total_cores: int, input_bytes: int,
                 target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Shuffle and scan sizing for a cluster run.

    Starts with enough shuffle partitions that each holds about
    ``target_partition_bytes`` of the input (at least two per core) and lets
    adaptive execution coalesce the small ones and split skewed ones, so
    partitions fit in executor memory without tuning per job.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
            4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "clinicflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming progress and job output.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session with neither set gets a fresh temporary folder, which
    is then also registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="clinicflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/clinicflow/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the work folder and read it back.

    Cuts lineage like a checkpoint: later stages (and recomputation after a
    lost executor) start from the written files, so values fixed here, such
    as generated keys, never change. Parquet is columnar, so re-reads prune
    columns. The work folder is scratch space and needs its own retention.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"materialized/{label}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(*jobs: Callable[[], object]) -> None:
    """Run independent Spark jobs at the same time; the first failure is raised."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()
