"""Read and write CSV in the dialect that spreadsheets and BI tools expect (RFC 4180), with a lossless round trip."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.storage.location import Location

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and an empty string as "". The reader distinguishes them only if its
# null marker is a different value, so use a code point that Unicode reserves for internal use.
READER_NULL_SENTINEL = chr(0xFFFF)
UNFINISHED, REPLACED = "_unfinished", "_replaced"


def write_csv(df: DataFrame, directory: Location) -> None:
    """Overwrite an extract with a directory of CSV files, each with a header. Sorted rows stay in file-name order.

    The files are written to a staging directory and moved into place only when complete, so a failure leaves the
    previous extract intact. The previous extract is backed up under ``_replaced``.
    """
    parent, _, name = directory.path.rpartition("/")
    attempt_id = f"{name}-{uuid.uuid4().hex[:8]}"
    staging_dir, backup_dir = (
        Location(directory.spark, parent) / subdir / attempt_id
        for subdir in (UNFINISHED, REPLACED)
    )
    try:
        df.write.options(**CSV_OPTIONS).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).csv(str(staging_dir))
        if directory.exists():
            directory.move_to(backup_dir)
        staging_dir.move_to(directory)
    except BaseException:
        if backup_dir.exists() and not directory.exists():
            backup_dir.move_to(directory)
        staging_dir.remove()
        raise


def is_complete(directory: Location) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker from a completed ``write_csv``."""
    return (directory / "_SUCCESS").exists()


def read_csv(directory: Location, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header or value does not match the schema."""
    return directory.spark.read.options(**CSV_OPTIONS).csv(
        str(directory),
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=READER_NULL_SENTINEL,
    )


def read_header(directory: Location) -> list[str]:
    """Return the column names from the CSV header."""
    return directory.spark.read.options(**CSV_OPTIONS).csv(str(directory)).columns
