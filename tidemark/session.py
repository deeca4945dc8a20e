"""Spark session defaults for the warehouse jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the warehouse defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    It is the cluster's checkpoint directory (``spark.checkpoint.dir`` or the one
    given to ``SparkContext.setCheckpointDir``). Jobs never invent a local one.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not path:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return path.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where several branches of one job read the same intermediate (the routed
    change feed, dimension cells, repaired logs): the branches then
    scan one table, with column pruning, filter pushdown and real size statistics,
    instead of each recomputing the lineage. Lineage is cut, so a lost executor costs a
    re-read, not a recomputation. The tables of a run lie in a folder of its own, which is
    removed when the Python process ends.
    """
    spark = df.sparkSession
    path = f"{_run_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_folders: dict[str, str] = {}


def _run_folder(spark: SparkSession) -> str:
    """This process's folder for intermediate tables, made on first use."""
    root = work_dir(spark)
    if root not in _folders:
        folder = f"{root}/tables/{uuid.uuid4().hex}"
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(path)
        files.deleteOnExit(path)
        _folders[root] = folder
    return _folders[root]
