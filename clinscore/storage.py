"""Where jobs keep their own files: models, stream checkpoints and written tables.

All of it lives under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor and a restarted driver can reach it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT = "clinscore"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from the session.

    ``spark.checkpoint.dir`` names it; a session without that setting uses a folder in
    its warehouse, which executors and a restarted driver reach as well.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return (d or f"{spark.conf.get('spark.sql.warehouse.dir')}/_{_ROOT}").rstrip("/")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder and read back.

    This cuts the lineage: later steps read the files, also after executors are lost.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of a job; a fresh one unless ``run`` names an earlier run."""
    return f"{shared_dir(spark)}/{_ROOT}/{job}/{run or uuid.uuid4().hex}"


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, used to keep per-dataset models apart."""
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:16]


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the models trained on the tables in ``data_dir``."""
    return f"{shared_dir(spark)}/{_ROOT}/models/{dataset_tag(data_dir)}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


class Scratch:
    """Intermediate tables of one run, in a shared folder that only this run uses.

    As a context manager it removes its folder at the end, so read the result out of it before.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = job_dir(spark, job)
        self.made: dict[DataFrame, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read back; this cuts its lineage."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.made[table] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that ``write`` returned."""
        self._remove(self.made.pop(table))

    def _remove(self, path: str) -> None:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self.path)
