"""Reading input tables and publishing result tables.

Result tables are published as immutable snapshot folders next to a small
pointer file.  A writer fills a new folder, then atomically replaces the
pointer, so a reader sees either the previous complete table or the new one,
never a half-written one.  Rewriting a table replaces it rather than appending.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipwarden.session import new_work_dir

POINTER_FILE = "_CURRENT"
COMPLETE_MARKER = "_COMPLETE"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``net_events``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def where_made(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)``, tested after the columns of ``df`` are made.

    Spark moves a filter below the columns that it reads and makes them again there,
    once for each mention.  For columns that are parsed from text this costs far more
    than the rows it saves; a row number, which cannot be made again, prevents it.
    """
    numbered = df.withColumn("_row_no", F.monotonically_increasing_id())
    return numbered.where(condition & (F.col("_row_no") >= 0)).drop("_row_no")


def land(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage with files that survive lost executors, and gives the
    planner the true size of the table.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """(JVM view, Hadoop file system, Hadoop path) for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file by writing a temporary file and renaming it."""
    jvm, fs, jpath = hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # rename over an existing file is not allowed on every file system, so
    # the old pointer goes first; readers fall back to the newest snapshot
    # folder during that instant (see current_snapshot).
    if fs.exists(jpath):
        fs.delete(jpath, False)
    if not fs.rename(tmp, jpath):
        raise IOError(f"could not publish {path}")


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """First line of a small text file (stripped), or None if it does not exist."""
    jvm, fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    try:
        stream = fs.open(jpath)
    except Py4JJavaError:
        # removed since the check (a publisher swapping the pointer)
        return None
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine().strip()
    finally:
        reader.close()


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the table's current snapshot, or None when it has none."""
    name = read_first_line(spark, f"{table_dir}/{POINTER_FILE}")
    if name is not None:
        return f"{table_dir}/{name}"
    jvm, fs, jroot = hadoop_fs(spark, table_dir)
    if not fs.exists(jroot):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(jroot)
                   if s.isDirectory() and s.getPath().getName().startswith("snapshot="))
    complete = [n for n in names
                if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{n}/{COMPLETE_MARKER}"))]
    return f"{table_dir}/{complete[-1]}" if complete else None


def publish_snapshot(data, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write a new snapshot of the table and switch readers to it.

    ``data`` is one DataFrame, or a dict of named DataFrames written side by
    side into the snapshot (published together by one pointer switch).
    """
    first = data if not isinstance(data, dict) else next(iter(data.values()))
    spark = first.sparkSession
    existing = current_snapshot(spark, table_dir)
    seq = 0
    if existing:
        seq = int(existing.rsplit("snapshot=", 1)[1].split("-", 1)[0]) + 1
    name = f"snapshot={seq:08d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_dir}/{name}"
    parts = data if isinstance(data, dict) else {None: data}
    for part, df in parts.items():
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target if part is None else f"{target}/{part}")
    write_text_atomically(spark, f"{target}/{COMPLETE_MARKER}", name + "\n")
    write_text_atomically(spark, f"{table_dir}/{POINTER_FILE}", name + "\n")
    return target


def read_snapshot(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The current snapshot of a published table (empty if none and a schema is given)."""
    path = current_snapshot(spark, table_dir)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no published snapshot under {table_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
