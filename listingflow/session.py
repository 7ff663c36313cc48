"""Where jobs keep their state: tables, checkpoints and scratch output.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, or else under the SQL warehouse; nothing goes to a
machine-local temporary folder.
Each run takes its own fresh sub-folder, so runs never overwrite each other.
"""

import uuid

from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder for jobs' state: ``spark.checkpoint.dir``, or a folder in the SQL warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_jobs"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return f"{state_root(spark)}/listingflow/{label}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, label: str, **options):
    """Write ``df`` once under the shared root, with the writer's ``options``, and read it back.

    Cuts the lineage where a plan would otherwise read and parse its input
    several times (once per branch); a lost executor then recomputes from the
    written files, not from the raw input.
    """
    path = new_run_dir(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def matching_paths(spark: SparkSession, pattern: str) -> list:
    """Paths that match a glob pattern, on any store that Spark reads."""
    store, where = _hadoop_path(spark, pattern)
    return [found.getPath().toString() for found in store.globStatus(where) or []]


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Puts Spark's marker of a finished write into ``folder``."""
    store, where = _hadoop_path(spark, f"{folder}/_SUCCESS")
    store.create(where, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file, replacing one of that name."""
    store, where = _hadoop_path(spark, path)
    stream = store.create(where, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any store that Spark reads."""
    store, where = _hadoop_path(spark, path)
    return store.exists(where) and store.getFileStatus(where).isFile()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder; callers pass only folders that they made themselves in this run."""
    store, where = _hadoop_path(spark, path)
    store.delete(where, True)
