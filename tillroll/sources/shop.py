"""Access to a directory of source tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import SchemaError
from tillroll.parallel import parallel_map
from tillroll.sources import schemas
from tillroll.sources.sales import Sales
from tillroll.storage.location import Location

ORDER_TABLES = ("order_items", "products", "users")
# By default, a file stream ignores new files whose timestamp is more than a week older than the latest file's.
MAX_FILE_AGE = "36500d"


class Shop:
    """The source tables for one run. Each is validated and listed once, so all jobs see the same files.

    ``path_overrides`` maps table names to paths that replace their default locations.
    """

    def __init__(self, spark: SparkSession, source_dir: str, **path_overrides: str):
        self.spark = spark
        self.folder = Location(spark, source_dir).absolute()
        self.elsewhere = path_overrides
        self._opened: dict[str, DataFrame] = {}
        self._sales: Sales | None = None

    def relisted(self, **path_overrides: str) -> "Shop":
        """Return a new ``Shop`` with a fresh file listing and any additional path overrides."""
        return Shop(self.spark, str(self.folder), **self.elsewhere | path_overrides)

    def location(self, name: str) -> Location:
        return Location(
            self.spark, self.elsewhere.get(name, f"{self.folder}/{name}.parquet")
        )

    def table(self, name: str) -> DataFrame:
        """Read a source table with only its declared columns, dropping any extra data or partition columns."""
        return _select_declared_columns(self._open(name), name)

    def tables(self, *names: str) -> list[DataFrame]:
        parallel_map(
            self.spark, self._open, [name for name in names if name not in self._opened]
        )
        return [self.table(name) for name in names]

    def sales(self) -> Sales:
        self._sales = self._sales or Sales(*self.tables(*ORDER_TABLES))
        return self._sales

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a source table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(self._open(name).schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A file stream accepts a directory or a glob pattern, but not a plain path to a single file.
        source_path = (
            self.folder / f"{{{name}}}.parquet"
            if self.location(name).is_file()
            else self.location(name)
        )
        return _select_declared_columns(
            reader.option("maxFileAge", MAX_FILE_AGE).parquet(str(source_path)), name
        )

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._check(name)
            self._opened[name] = self.spark.read.schema(schemas.ddl(name)).parquet(
                str(self.location(name))
            )
        return self._opened[name]

    def _check(self, name: str) -> None:
        location = self.location(name)
        if not location.exists():
            raise SchemaError(f"The source table {name} is not at {location}.")
        try:
            schemas.validate_schema(
                name, dict(self.spark.read.parquet(str(location)).dtypes)
            )
        except AnalysisException as error:
            # Treat a directory with no files yet as an empty table.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    declared_columns = list(schemas.TABLES[name])
    return df if df.columns == declared_columns else df.select(*declared_columns)
