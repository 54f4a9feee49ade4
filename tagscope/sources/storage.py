"""Folder helpers over the Hadoop file system that Spark itself uses.

Stages are written as Parquet tables; a folder counts as complete once the
writer's ``_SUCCESS`` marker is present. Snapshots of keyed tables are written
as numbered versions so that a new version never overwrites the one being read.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark writer finished the table at ``path``."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath)]


def input_signature(spark: SparkSession, paths: list[str]) -> list:
    """Changes whenever a file under the given paths does; Spark lists folders and sums their files up."""
    sig = []
    for p in sorted(paths):
        if is_folder(spark, p):
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
            each = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
            sig.append([p, *files.agg(F.count("path"), F.sum(each)).first()])
        elif path_exists(spark, p):
            fs, hpath = _fs(spark, p)
            status = fs.getFileStatus(hpath)
            sig.append([p, int(status.getLen()), int(status.getModificationTime())])
        else:
            sig.append([p, None])
    return sig


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of this library's source, in a folder or a zip, so stages written by other code are never reused."""
    digest = hashlib.sha256()
    folders = [resources.files(__package__.partition(".")[0])]
    while folders:
        for item in sorted(folders.pop().iterdir(), key=lambda x: x.name):
            if item.is_dir():
                folders.append(item)
            elif item.name.endswith(".py"):
                digest.update(item.name.encode() + item.read_bytes())
    return digest.hexdigest()[:16]


def fingerprint(spark: SparkSession, paths: list[str], params: dict | None = None) -> str:
    """Short hash naming the stage folder of one set of inputs, parameters and code version."""
    payload = json.dumps({"inputs": input_signature(spark, paths), "params": params or {},
                          "code": code_version()}, sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


def job_folder(spark: SparkSession, job: str, paths: list[str], params: dict | None = None) -> str:
    """Folder for one job's stages under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tagscope/{job}/{fingerprint(spark, paths, params)}"


def state_folder(spark: SparkSession, name: str, root: str) -> str:
    """Folder of a table that outlives runs: the same for one data folder, whatever its files and this code become."""
    data = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tagscope/state/{data}/{name}"


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Persist an intermediate table, replacing an earlier or half-written copy."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write the partitions that ``df`` has rows for, replacing their earlier contents; all others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def staged(spark: SparkSession, path: str, build, partition_by: list[str] | None = None) -> DataFrame:
    """Return the table at ``path``, building and writing it first if it is not complete.

    This is how jobs resume: a stage finished by an earlier, interrupted run is read
    back instead of being computed again.
    """
    if not is_complete(spark, path):
        write_stage(build(), path, partition_by)
    return read_stage(spark, path)


_VERSION = re.compile(r"^v=(\d+)$")


def snapshot_versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions of a snapshot table, oldest first."""
    versions = []
    for name in list_children(spark, table):
        m = _VERSION.match(name)
        if m and is_complete(spark, f"{table}/{name}"):
            versions.append(int(m.group(1)))
    return sorted(versions)


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    versions = snapshot_versions(spark, table)
    return f"{table}/v={versions[-1]:08d}" if versions else None


def write_snapshot(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and return its folder."""
    spark = df.sparkSession
    versions = snapshot_versions(spark, table)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table}/v={nxt:08d}"
    df.write.mode("overwrite").parquet(path)
    return path
