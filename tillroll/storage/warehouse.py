"""The output warehouse shared by all jobs: one root directory and one catalog namespace for the marts."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.errors import MissingArtifactError, SettingError
from tillroll.storage.csv_files import REPLACED, UNFINISHED
from tillroll.storage.location import Location
from tillroll.storage.scratch import register_cleanup, current_scratch
from tillroll.storage.table import Table
from tillroll.storage.versions import RETAINED_VERSIONS, VersionStore

log = logging.getLogger(__name__)


class Warehouse:
    """Stores marts, working tables, models, CSV extracts, reports and stream state under one root.

    The files are the source of truth and the catalog only references them, so jobs in separate applications
    can read each other's output with or without a shared metastore. The last ``keep_versions`` of each mart,
    table and model are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "marts",
        keep_versions: int = RETAINED_VERSIONS,
    ):
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise SettingError(
                f"A namespace may hold only letters, digits and underscores, not {namespace!r}."
            )
        if keep_versions < 2:
            raise SettingError(
                "Keep at least two versions: a job derives each version from the one before it."
            )
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.namespace = namespace
        self.keep_versions = keep_versions
        self._marts: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that is dropped when the ``scratch_scope`` or, if none, the application ends."""
        warehouse = cls(
            spark,
            str(current_scratch(spark).new_folder()),
            f"temporary_{uuid.uuid4().hex[:12]}",
        )

        def drop_namespace() -> None:
            if spark.sparkContext._jsc is not None:
                spark.sql(f"DROP DATABASE IF EXISTS {warehouse.namespace} CASCADE")

        register_cleanup(drop_namespace)
        return warehouse

    def catalog_name(self, relation: str) -> str:
        return f"`{self.namespace}`.{relation}"

    def mart_table(self, name: str) -> Table:
        return self._marts.setdefault(
            name, Table(self.root / "marts" / name, keep_versions=self.keep_versions)
        )

    def mart(self, name: str) -> DataFrame:
        """Read the current snapshot of a mart."""
        table = self.mart_table(name)
        if not table.exists():
            raise MissingArtifactError(
                f"The mart {name} is not in {self.root}; run build_marts first."
            )
        return table.read()

    def replace_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a mart, point its catalog entry at the new files and return the stored data."""
        self.check_mart_name(name)
        self.mart_table(name).replace(df)
        return self._point_catalog_at(name)

    def register_mart(self, name: str) -> DataFrame:
        """Register a stored mart in this session's catalog."""
        self.check_mart_name(name)
        return self._point_catalog_at(name)

    def check_mart_name(self, name: str) -> None:
        """Raise if the catalog already uses this name for anything other than this warehouse's mart."""
        qualified_name = self.catalog_name(name)
        if self.spark.catalog.tableExists(qualified_name):
            ((metadata_json,),) = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON"
            ).collect()
            table_path = json.loads(metadata_json).get("location", "")
            mart_dir = self.root / "marts" / name
            if (
                not table_path
                or not Location(self.spark, table_path).hadoop_path.getParent()
                == mart_dir.hadoop_path
            ):
                raise SettingError(
                    f"{qualified_name} does not belong to {self.root}; drop it or choose another namespace."
                )

    def check_view_name(self, name: str) -> None:
        qualified_name = self.catalog_name(name)
        if (
            self.spark.catalog.tableExists(qualified_name)
            and self.spark.catalog.getTable(qualified_name).tableType != "VIEW"
        ):
            raise SettingError(
                f"{qualified_name} does not belong to {self.root}; drop it or choose another namespace."
            )

    def replace_view(self, name: str, query: str) -> None:
        self._create_namespace()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")

    def table(
        self, name: str, key: Sequence[str] = (), schema: StructType | str | None = None
    ) -> Table:
        """Return a working table that persists between job runs."""
        return Table(
            self.root / "tables" / name, key, schema, keep_versions=self.keep_versions
        )

    def model(self, name: str) -> VersionStore:
        return VersionStore(self.root / "models" / name, self.keep_versions)

    def extract(self, name: str) -> Location:
        return self.root / "extracts" / name

    def stream(self, name: str) -> Location:
        return self.root / "streams" / name

    def report(self, name: str, metrics: Mapping) -> None:
        """Log a job's metrics and save them as JSON alongside its output."""
        report_json = json.dumps(metrics, indent=2, ensure_ascii=False, default=str)
        log.info("%s: %s", name, report_json)
        (self.root / "reports" / f"{name}.json").write_text(report_json)

    def read_report(self, name: str) -> dict:
        return json.loads((self.root / "reports" / f"{name}.json").read_text())

    def superseded_folders(self) -> list[str]:
        """List expired versions and directories orphaned by killed runs, for cleanup while no job is writing.

        A job only deletes directories it created, so these must be removed separately.
        """
        retention = {
            "{marts,models,tables}/*": self.keep_versions,
            "streams/*/*": RETAINED_VERSIONS,
        }
        stores = [
            VersionStore(self.root / "/".join(parts), retention[glob])
            for glob in retention
            for parts in self.root.find(glob)
        ]
        extracts = [
            self.root / "/".join(parts)
            for parts in self.root.find(f"extracts/{{{REPLACED},{UNFINISHED}}}/*")
        ]
        return [
            *(store.path(layer) for store in stores for layer in store.superseded()),
            *map(str, extracts),
        ]

    def _point_catalog_at(self, name: str) -> DataFrame:
        mart_df = self.mart(name)
        qualified_name = self.catalog_name(name)
        quoted_path = _quote_sql_string(self.mart_table(name).versions.latest_path())
        self._create_namespace()
        if (
            self.spark.catalog.tableExists(qualified_name)
            and self.spark.table(qualified_name).dtypes == mart_df.dtypes
        ):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {quoted_path}")
        else:
            # The table is external, so dropping it does not delete its data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({mart_df.schema.toDDL()}) USING parquet LOCATION {quoted_path}"
            )
        return mart_df

    def _create_namespace(self) -> None:
        quoted_path = _quote_sql_string(str(self.root / "catalog"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {quoted_path}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
