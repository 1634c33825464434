"""Base class and helpers for streaming jobs: state storage and exactly-once micro-batch processing."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions.columns import named_exprs
from tillroll.functions.joins import estimate_size_bytes
from tillroll.session import default_settings
from tillroll.sources.sales import Sales
from tillroll.sources.shop import Shop
from tillroll.storage.scratch import Scratch, scratch_scope
from tillroll.storage.table import Table
from tillroll.storage.warehouse import Warehouse
from tillroll.streaming.accounts import UserLookup

# State grows with the data, so store it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SOURCE_BYTES_PER_PARTITION = 2**30
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job in which micro-batch n writes version n + 1 of each of its tables.

    On restart, Spark replays the uncommitted batch with the same rows. Versions that are already published
    are skipped and the rest are derived from their previous versions, so no data is lost or duplicated.

    Each batch refreshes the user and product file listings, then publishes its result as the view ``stream_<name>``.
    """

    name: str
    source: str
    output_mode = "append"
    user_columns: Sequence[str] = ()

    def __init__(self, shop: Shop, warehouse: Warehouse, files_per_batch: int = 1000):
        self.spark = shop.spark
        self.shop = shop
        self.warehouse = warehouse
        self.files_per_batch = files_per_batch
        self.folder = warehouse.stream(self.name)
        self.accounts = UserLookup(self.folder, self.user_columns)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the ``source`` stream."""
        return df

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int, scratch: Scratch) -> None:
        """Write the given version of the job's tables from one micro-batch of ``transform`` output.

        A stateful batch must be computed exactly once, even if its version exists: materialize it with ``keep``.
        """

    @abstractmethod
    def result_sql(self) -> str:
        """Return the SQL query for the job's output, built on its tables' ``as_sql`` subqueries."""

    def result(self) -> DataFrame:
        """Return the job's output as of the last applied batch."""
        return self.spark.sql(self.result_sql())

    def prepare(self) -> None:
        """Perform any setup required before the first batch of a run."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream with trigger interval ``every``. If unset, process available data and stop."""
        self.prepare()
        self._publish()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        stream_df = self.transform(self.shop.stream(self.source, self.files_per_batch))
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_batch
        )
        settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": self._partitions()}
        # A streaming query copies the session configuration when it starts.
        with _START_LOCK, default_settings(self.spark, settings):
            return (
                writer.option("checkpointLocation", str(self.folder / "checkpoint"))
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
    ) -> Table:
        return Table(self.folder / name, key, schema, sorted_by)

    @property
    def sales(self) -> Sales:
        """The rules used to validate incoming order lines, with the products and users as of this batch."""
        return self.shop.sales()

    def _partitions(self) -> str:
        """Size the shuffle partition count to the cluster and source, as it is fixed once the stream first starts."""
        partitions_by_size = (
            estimate_size_bytes(self.shop.table(self.source))
            // SOURCE_BYTES_PER_PARTITION
        )
        return str(max(self.spark.sparkContext.defaultParallelism, partitions_by_size))

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.shop = self.shop.relisted()
        with scratch_scope(self.spark) as scratch:
            self.apply(batch_df, batch_id + 1, scratch)
        self._publish()

    def _publish(self) -> None:
        self.warehouse.replace_view(f"stream_{self.name}", self.result_sql())


def add_to_totals(
    totals: Table, increments_df: DataFrame, group_columns: Sequence[str], version: int
) -> None:
    """Publish a new version of a small totals table by adding the increments to the previous version."""
    totals.replace(
        compute_running_totals(totals, increments_df, group_columns, version), version
    )


def compute_running_totals(
    totals: Table, increments_df: DataFrame, group_columns: Sequence[str], version: int
) -> DataFrame:
    sum_exprs = {
        column: f"sum({column})"
        for column in increments_df.columns
        if column not in group_columns
    }
    previous_df = totals.read(before=version).select(increments_df.columns)
    return (
        previous_df.unionByName(increments_df)
        .groupBy(*group_columns)
        .agg(*named_exprs(**sum_exprs))
    )
