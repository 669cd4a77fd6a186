"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write below the folder the
cluster names in ``spark.checkpoint.dir``.  The library never invents a machine-local
folder; callers that run without a configured folder (tests, local tools) set one first.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A local session with AQE on, UTC session time and the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName("roadlens")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder for one run of a job."""
    return f"{work_dir(spark)}/roadlens/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, compression: str = "snappy", **options: object) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage with a copy that outlives any executor, so that values computed in
    Python are computed once and later joins know their size.  ``options`` go to the writer.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``roadlens`` importable in Python workers (once per application).

    Jobs that run Python code on executors need the package there.  It is zipped into a
    temporary file of the driver, which Spark hands out to the executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadlens-"), "roadlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as packed:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    packed.write(path, os.path.relpath(path, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
