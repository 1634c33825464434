"""A versioned Parquet table with atomic overwrite, append and upsert."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tillroll.errors import MissingArtifactError, SettingError
from tillroll.functions.columns import (
    create_empty_df,
    null_safe_join_condition,
    union_by_name,
)
from tillroll.storage.location import Location
from tillroll.storage.versions import RETAINED_VERSIONS, Layer, VersionStore

RowFilter = Callable[[DataFrame], DataFrame]
LAYERS_PER_MERGE = 8
ROWS_PER_SORTED_PAGE = 100


class Table:
    """A merge-on-read table that stores each batch as a layer, so write cost scales with batch size.

    With a ``key``, reads return the latest row per key; without one, batches are appended. Every write takes an
    optional version number and is a no-op if that is already the latest, which makes batch replays idempotent.
    With a ``schema``, a table that was never written reads as empty. With ``sorted_by``, files are range-partitioned
    on that column and use small pages, so Parquet statistics let selective reads skip nearly all rows.
    """

    def __init__(
        self,
        location: Location,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
        sorted_by: str | None = None,
        keep_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = location.spark
        self.versions = VersionStore(location, keep_versions)
        self.key = list(key)
        self.schema = schema
        self.sorted_by = sorted_by

    def exists(self) -> bool:
        return self.has(0)

    def has(self, version: int) -> bool:
        """Return whether this version or a later one has been published."""
        return self.versions.next_number() > version

    def is_one_batch(self) -> bool:
        """Return whether the table consists of a single layer, as it does after ``replace``."""
        return len(self.versions.in_force()) == 1

    def read(
        self, before: int | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``only`` filters rows by key. It is applied at scan time, before any shuffle.
        """
        layers = self.versions.in_force(before)
        if layers:
            return self._combine(layers, only)
        if self.schema is None:
            raise MissingArtifactError(f"There is no table at {self.versions.folder}.")
        return create_empty_df(self.spark, self.schema)

    def as_sql(self) -> str:
        """Return a SQL subquery that reads the current snapshot from its files, for use in a catalog view."""
        if not self.exists():
            columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in self.read().dtypes
            )
            return f"(SELECT {columns} LIMIT 0)"
        base, *deltas = (
            Location(self.spark, self.versions.path(layer)).sql_name()
            for layer in self.versions.in_force()
        )
        if not self.key or not deltas:
            return f"({' UNION ALL '.join(f'SELECT * FROM {relation}' for relation in [base, *deltas])})"
        key = ", ".join(self.key)
        join_condition = " AND ".join(
            f"old.{column} <=> new.{column}" for column in self.key
        )
        selects = (
            f"SELECT {key}, struct(*) AS row, {i} AS batch FROM {delta}"
            for i, delta in enumerate(deltas)
        )
        latest_sql = f"SELECT max_by(row, batch) AS row FROM ({' UNION ALL '.join(selects)}) GROUP BY {key}"
        merged_sql = f"SELECT * FROM {base} old ANTI JOIN new ON {join_condition} UNION ALL SELECT * FROM new"
        return f"(WITH new AS (SELECT row.* FROM ({latest_sql})) {merged_sql})"

    def last_batch(self) -> DataFrame:
        """Read the rows from the latest write."""
        return self._scan(self.versions.in_force()[-1])

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        if not self._is_repeat(version):
            self.versions.publish(self._writer(df), last=version)
            self.schema = df.schema

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Append a batch, or upsert it if the table has a key. An upsert batch must have one row per key."""
        if not self._is_repeat(version):
            version = self.versions.next_number() if version is None else version
            self._merge_small_layers(version)
            self.versions.publish(self._writer(df), first=version, last=version)

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        if self.sorted_by is None:
            return df.write.parquet
        sort_columns = list(dict.fromkeys([self.sorted_by, *self.key]))
        sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        return sorted_df.write.option(
            "parquet.page.row.count.limit", ROWS_PER_SORTED_PAGE
        ).parquet

    def _is_repeat(self, version: int | None) -> bool:
        """Return whether this replays the latest write. Raise on an older version, as its writer is out of sync."""
        if version is None:
            return False
        latest_version = self.versions.next_number() - 1
        if version < latest_version:
            raise SettingError(
                f"{self.versions.folder} is at version {latest_version}, ahead of {version}. "
                "A stream's checkpoint and tables must be kept or discarded together."
            )
        return version == latest_version

    def _merge_small_layers(self, version: int) -> None:
        """Compact the last 8 batches on every 8th version, the last 64 on every 64th, and so on.

        Both the layer count and write amplification grow logarithmically with the number of versions.
        """
        span = 1
        while version and version % (span * LAYERS_PER_MERGE) == 0:
            span *= LAYERS_PER_MERGE
        layers = [
            layer for layer in self.versions.in_force() if layer.first >= version - span
        ]
        if len(layers) > 1:
            self.versions.publish(
                self._writer(self._combine(layers)), layers[0].first, layers[-1].last
            )

    def _combine(self, layers: list[Layer], only: RowFilter | None = None) -> DataFrame:
        only = only or (lambda df: df)
        if not self.key or len(layers) == 1:
            return only(self._scan(*layers))
        # The base layer is by far the largest. It is already unique by key, so only the deltas are deduplicated.
        base, *deltas = layers
        latest_df = (
            only(
                union_by_name(
                    self._scan(layer).withColumn("_version", lit(layer.last))
                    for layer in deltas
                )
            )
            .groupBy(*self.key)
            .agg(expr("max_by(struct(*), _version) AS newest"))
            .select("newest.*")
            .drop("_version")
        )
        old_df = only(self._scan(base)).alias("old")
        new_df = latest_df.alias("new")
        return old_df.join(
            new_df, null_safe_join_condition("old", "new", self.key), "left_anti"
        ).unionByName(latest_df)

    def _scan(self, *layers: Layer) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*map(self.versions.path, layers))
