"""Session settings the operators are written for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (countdowns and day counts on timestamp_ntz values
# shift by an hour in a zone with daylight saving), adaptive execution for skewed keys and small
# shuffles, and Arrow for functions on text.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "souk",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, and streaming jobs keep their checkpoints and sinks under it.
    The folder must be on storage every executor sees; a job fails rather than pick a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root, for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def _on_storage(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path`` (a plain path or any URI Spark can read), and the path on it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def delete_at_exit(spark: SparkSession, folder: str) -> None:
    """Have Spark's driver delete ``folder``, which this run made, when the application ends."""
    files, path = _on_storage(spark, folder)
    files.deleteOnExit(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever storage it lies."""
    files, found = _on_storage(spark, path)
    return files.exists(found)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, on whatever storage it lies."""
    files, found = _on_storage(spark, path)
    return files.exists(found) and files.getFileStatus(found).isFile()


def folder_names(spark: SparkSession, folder: str) -> set[str]:
    """The names in a folder on any storage; none when there is no such folder."""
    files, path = _on_storage(spark, folder)
    return {status.getPath().getName() for status in files.listStatus(path)} if files.exists(path) else set()


def materialize(df, purpose: str):
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes ``df`` once; the copy lives on shared
    storage, so a lost executor costs no recomputation of earlier steps. The copy goes when the
    application ends.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    delete_at_exit(df.sparkSession, folder)
    return df.sparkSession.read.parquet(folder)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: it grows with the number of keys and must not live on the heap.

    Set before every start, so a restart from a checkpoint always finds the same state store provider.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
