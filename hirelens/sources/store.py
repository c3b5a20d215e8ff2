"""Where jobs write their tables, and how a set of tables is published atomically.

The *work root* lies in the shared folder that the cluster names in
``spark.checkpoint.dir`` (or that the application gave to ``setCheckpointDir``). It is the
same in every session with that setting, so tables are built once and streams resume.
Only a local session without a setting gets a private folder; on a cluster a missing
setting is an error, because executors would write to disks of their own.

A *version* is a folder holding several tables. It becomes visible only once its
marker file ``_PUBLISHED`` exists, and the marker is written after every table
and check succeeded, so readers see all tables of a version or none of them.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"
#: Raise the number when stored tables change their meaning or columns.
LAYOUT = "hirelens-4"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def work_root(spark: SparkSession) -> str:
    """The folder for written tables, shared by all sessions with the same checkpoint setting."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            folder = tempfile.mkdtemp(prefix="hirelens-work-")
        sc.setCheckpointDir(folder)
    # Spark puts each session's checkpoints into a random folder below the one that was set.
    return f"{sc.getCheckpointDir().rstrip('/').rpartition('/')[0]}/{LAYOUT}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing an existing one."""
    fs, p = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under another name, then rename it: once it exists, it is complete.

    An existing one stays as it is.
    """
    fs, p = _hadoop_fs(spark, path)
    draft_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    _, draft = _hadoop_fs(spark, draft_path)
    write_text(spark, draft_path, text)
    if fs.exists(p) or not fs.rename(draft, p):
        fs.delete(draft, False)
        if not fs.exists(p):
            raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, p = _hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the path, size and modification time of every input file."""
    parts = []
    for path in paths:
        fs, p = _hadoop_fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}|missing")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            parts.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


def is_published(spark: SparkSession, version_dir: str) -> bool:
    return exists(spark, f"{version_dir}/{MARKER}")


def publish(spark: SparkSession, version_dir: str, manifest: dict) -> None:
    """Make a fully written version visible by writing its marker last."""
    write_marker(spark, f"{version_dir}/{MARKER}", json.dumps(manifest, sort_keys=True))


def read_manifest(spark: SparkSession, version_dir: str) -> dict:
    return json.loads(read_text(spark, f"{version_dir}/{MARKER}"))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def remove(spark: SparkSession, version_dir: str) -> None:
    """Delete a published folder that the caller wrote: its marker first, so that nobody reads half of it."""
    for path in (f"{version_dir}/{MARKER}", version_dir):
        fs, p = _hadoop_fs(spark, path)
        fs.delete(p, True)


def write_once(spark: SparkSession, folder: str, build: Callable[[str], None]) -> str:
    """Let ``build`` write into a folder unless it is published already; a reader never sees it change."""
    if not is_published(spark, folder):
        build(folder)
        publish(spark, folder, {})
    return folder
