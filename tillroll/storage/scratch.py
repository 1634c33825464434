"""Intermediate results, written to the cluster's shared checkpoint directory.

A materialised table survives executor loss, supports column pruning, and has accurate size statistics,
which Spark uses to decide whether it can be broadcast.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import SettingError
from tillroll.storage.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE: ContextVar[Scratch | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. A local session without one uses its SQL warehouse folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise SettingError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return Location(spark, checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir"))


class Scratch(ExitStack):
    """A unique temporary directory, deleted when the ``with`` block exits or, failing that, on application exit."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.spark = spark
        self.folder = get_checkpoint_dir(spark) / f"tillroll-{uuid.uuid4().hex}"
        self.folder.file_system.mkdirs(self.folder.hadoop_path)
        self.folder.file_system.deleteOnExit(self.folder.hadoop_path)
        self.callback(
            self.folder.file_system.cancelDeleteOnExit, self.folder.hadoop_path
        )
        self.callback(self.folder.remove)

    def new_folder(self) -> Location:
        return self.folder / uuid.uuid4().hex

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write the DataFrame to Parquet and read it back, so it is computed only once."""
        path = str(self.new_folder())
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Scratch]:
    """Open a scope whose materialised results and temporary warehouses are deleted on exit."""
    with Scratch(spark) as scratch:
        scratch.callback(_SCOPE.reset, _SCOPE.set(scratch))
        yield scratch


def current_scratch(spark: SparkSession) -> Scratch:
    """Return the ``Scratch`` of the innermost ``scratch_scope``, or a new one that lasts until application exit."""
    return _SCOPE.get() or Scratch(spark)


def register_cleanup(callback: Callable[[], None]) -> None:
    scope = _SCOPE.get()
    (scope.callback if scope else atexit.register)(callback)


def materialize(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the ``current_scratch`` so several steps can reuse it without recomputation."""
    return current_scratch(df.sparkSession).keep(df)


def run_and_materialize(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, materialise its output, and delete its intermediate results."""
    outer_scratch = current_scratch(spark)
    with scratch_scope(spark):
        return outer_scratch.keep(job())
