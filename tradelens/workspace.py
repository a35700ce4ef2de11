"""Where jobs keep the stages they write.

Stages live under the shared folder that the cluster names in spark.checkpoint.dir, the
same folder Spark uses for checkpoints, so every executor can read what another wrote and a
lost executor never takes a stage with it. The folder is read from the session; callers
that run without one (tests, a laptop) set it when they build the session.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    DataFrame.checkpoint() writes under the same folder. A session running in local mode
    without the setting (a test or a laptop) gets a fresh scratch folder; on a cluster the
    setting is required, since a machine-local folder is not visible to other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", folder)
    folder = folder.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    return folder


def _named(spark: SparkSession, content: str, name: str) -> str:
    return f"{shared_folder(spark)}/tradelens/{hashlib.sha1(content.encode('utf-8')).hexdigest()[:16]}/{name}"


def input_files(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of a file, or of everything under a folder, one request per level."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, pattern = [], path.rstrip("/")
    while True:
        level = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern))
        if level is None or len(level) == 0:
            return "\n".join(found)
        found.append(re.sub(r"access_time=\d+", "", jvm.org.apache.commons.lang3.ArrayUtils.toString(level)))
        pattern += "/*"


def stage_path(spark: SparkSession, data_dir: str, name: str, *tables: str) -> str:
    """Folder of a named stage derived from some tables in data_dir.

    The folder depends on the files of these tables, so a stage stored before a new crawl file
    arrived, or before a file was replaced, is never taken for the current one. Changes to other
    tables leave the stage valid.
    """
    files = "\n".join(input_files(spark, table_path(data_dir, t)) for t in tables)
    return _named(spark, f"{data_dir.rstrip('/')}\n{files}", name)


def state_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a table or checkpoint that lives on while files arrive in data_dir."""
    return _named(spark, data_dir.rstrip("/"), name)


def table_path(data_dir: str, table: str) -> str:
    """Location of a source table: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
