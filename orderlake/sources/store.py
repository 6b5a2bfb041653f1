"""A table store: named tables under one root path, in one file format.

A table lives at ``<root>/<layer>/<name>`` as numbered versions. A write makes a
new version beside the old one, and readers take the newest complete version, so

* a rerun leaves one current copy,
* a write that stops part-way changes nothing and is repeated safely, and
* a table may be written from a plan that reads it.

Older versions stay on disk for readers that still use them, until
``remove_replaced`` is called. It removes the replaced versions that the same
Python process wrote. Those of earlier runs are listed by ``replaced``, for
removal with the storage's own tools; an age rule would also delete a current
table that is simply old.

``parquet`` is the default format; any other Spark file format works alike.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from orderlake.session import shared_dir

ROOT_SETTING = "spark.orderlake.root"
_written: set[str] = set()  # versions that this process made


class TableStore:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def _versions(self, layer: str, name: str) -> list[tuple[int, bool]]:
        """(number, complete) of each version; Spark marks a finished write with _SUCCESS."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/{name}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        found = [status.getPath() for status in fs.listStatus(folder)]
        return sorted((int(p.getName()[1:]), fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))
                      for p in found if p.getName()[:1] == "v" and p.getName()[1:].isdigit())

    def path(self, layer: str, name: str) -> str | None:
        """The folder of the newest complete version, if there is one."""
        complete = [number for number, done in self._versions(layer, name) if done]
        return f"{self.root}/{layer}/{name}/v{complete[-1]}" if complete else None

    def exists(self, layer: str, name: str) -> bool:
        return self.path(layer, name) is not None

    def read(self, layer: str, name: str, schema=None) -> DataFrame:
        path = self.path(layer, name)
        if path is None:
            raise ValueError(f"no complete version of {layer}/{name} under {self.root}")
        reader = self.spark.read.format(self.fmt)
        return (reader.schema(schema) if schema is not None else reader).load(path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Parquet tables are compressed with zstd, which takes less room than Spark's default."""
        writer = df.write.format(self.fmt)
        return writer.option("compression", "zstd") if self.fmt == "parquet" else writer

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        """Replace the table with ``df``, which may be derived from the table itself."""
        last = max((number for number, _ in self._versions(layer, name)), default=0)
        path = f"{self.root}/{layer}/{name}/v{last + 1}"
        self._writer(df).partitionBy(*(partition_by or [])).save(path)
        _written.add(path)
        return path

    def copies(self, layer: str, name: str) -> list[str]:
        """The folders of all versions of a table, the newest last."""
        return [f"{self.root}/{layer}/{name}/v{number}" for number, _ in self._versions(layer, name)]

    def replaced(self, layer: str, name: str) -> list[str]:
        """The versions that the current one has replaced."""
        current = self.path(layer, name)
        copies = self.copies(layer, name)
        return copies[:copies.index(current)] if current else []

    def remove_replaced(self, layer: str, name: str) -> list[str]:
        """Delete the replaced versions that this process wrote; returns those that are left.

        The current version is never touched, so a stop part-way leaves the table readable.
        """
        for path in self.replaced(layer, name):
            if path in _written:
                folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
                _written.discard(path)
        return self.replaced(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> str:
        """Add rows to the current version; the first append makes it."""
        path = self.path(layer, name)
        if path is None:
            return self.write(df, layer, name)
        self._writer(df).mode("append").save(path)
        return path


def lake(spark: SparkSession, folder: str) -> TableStore:
    """The store of the tables derived from a source folder; the same at every run.

    Its root is ``spark.orderlake.root`` or else a place in the shared folder.
    Each source folder has tables of its own below it.
    """
    root = spark.conf.get(ROOT_SETTING, None) or f"{shared_dir(spark)}/orderlake/tables"
    name = folder.rstrip("/")
    return TableStore(spark, f"{root}/{name.split('/')[-1]}-{hashlib.md5(name.encode()).hexdigest()[:10]}")


def publish(spark: SparkSession, folder: str, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Replace a table of the folder's lake and return it as stored."""
    store = lake(spark, folder)
    store.write(df, layer, name)
    return store.read(layer, name)
