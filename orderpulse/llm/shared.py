"""Folders and files that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for a new folder below the session's shared checkpoint folder.

    There is no other place: a folder of one machine cannot be read by executors elsewhere.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, files: int | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark
    plans them with the table's measured size.  ``files`` bounds the number of
    files where the rows are known to be few.
    """
    path = new_folder(df.sparkSession, label)
    if files:
        df = df.coalesce(files)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class Rounds:
    """A table that is written anew each round; only the latest copy stays on disk."""

    def __init__(self, df: DataFrame, label: str):
        self.label, self.path = label, None
        self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Write ``df``, which may read the present copy, and remove that one afterwards."""
        path, before = new_folder(df.sparkSession, self.label), self.path
        df.write.parquet(path)
        self.table, self.path = df.sparkSession.read.schema(df.schema).parquet(path), path
        if before:
            files, root = open_folder(before)
            files.delete_dir(root)


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """A stream whose file appears under ``name`` only once it is complete.

    Every attempt of a task writes to a name of its own and then takes the final
    name, so a repeated or speculative attempt replaces the file with an equal one.
    """
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    own = f"{root}/.{name}.{uuid.uuid4().hex}"
    try:
        with files.open_output_stream(own) as out:
            yield out
        files.move(own, f"{root}/{name}")
    except BaseException:
        if files.get_file_info(own).type != fs.FileType.NotFound:
            files.delete_file(own)
        raise
