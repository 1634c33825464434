"""Paths on any file system that Spark can access: local disk, HDFS or an object store."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path, with the few file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Location:
        """Return the fully qualified location, including its scheme, suitable for storing in a catalog."""
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.getFileStatus(self.hadoop_path).isFile()

    def find(self, pattern: str) -> list[list[str]]:
        """Return the paths matching a glob pattern, each as a list of components relative to this directory."""
        escaped_base = Location(
            self.spark, re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        )
        matches = (
            self.file_system.globStatus((escaped_base / pattern).hadoop_path) or []
        )
        return [
            status.getPath().toString().split("/")[-1 - pattern.count("/") :]
            for status in matches
        ]

    def sql_name(self) -> str:
        """Return a path-based identifier for this Parquet table, for SQL that outlives the session, such as a view."""
        return "parquet.`" + self.path.replace("`", "``") + "`"

    def move_to(self, destination: Location) -> None:
        """Move this directory to ``destination``, which must not already exist."""
        self.file_system.mkdirs(destination.hadoop_path.getParent())
        if destination.exists() or not self.file_system.rename(
            self.hadoop_path, destination.hadoop_path
        ):
            raise OSError(f"Could not rename {self} to {destination}.")

    def remove(self) -> None:
        """Delete this path recursively. Use only on directories that the caller created in this run."""
        self.file_system.delete(self.hadoop_path, True)

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
