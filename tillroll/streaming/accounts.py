"""Incremental user lookup that lets streams avoid scanning the growing users table in every batch."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillroll.functions.joins import build_batch_key_filter, join_dimension
from tillroll.sources.schemas import TABLES
from tillroll.sources.shop import Shop
from tillroll.storage.location import Location
from tillroll.storage.table import Table


class UserLookup:
    """A per-stream copy of selected ``users`` columns, sorted for lookups, plus a buffer for unmatched rows."""

    def __init__(self, location: Location, columns: Sequence[str] = ()):
        self.kinds = {column: TABLES["users"][column] for column in columns}
        schema = ", ".join(
            [
                "user_id bigint",
                *(f"{column} {dtype}" for column, dtype in self.kinds.items()),
            ]
        )
        self.users = Table(location / "users", ["user_id"], schema, sorted_by="user_id")
        self.copied_files = location / "user_files.txt"
        self.decided = Table(location / "decided")
        self.waiting = Table(location / "waiting")

    @contextmanager
    def updated_from(self, shop: Shop) -> Iterator[bool]:
        """Load new ``users`` files, or reload all if any was modified or deleted, and yield whether any changed.

        Files are recorded as loaded only after the block succeeds; loading them again is idempotent.
        """
        files_df = shop.spark.read.format("binaryFile").load(
            str(shop.location("users"))
        )
        fingerprint_sql = (
            "concat_ws(' ', length, unix_millis(modificationTime), _metadata.file_path)"
        )
        source_files = dict(
            files_df.selectExpr(fingerprint_sql, "_metadata.file_path").collect()
        )
        loaded_files = (
            set(self.copied_files.read_text().splitlines())
            if self.copied_files.exists()
            else set()
        )
        if loaded_files == source_files.keys():
            yield False
            return
        users_df = shop.relisted().table("users")
        write_fn = self.users.replace
        if loaded_files and loaded_files < source_files.keys():
            new_paths = [
                source_files[fingerprint]
                for fingerprint in source_files.keys() - loaded_files
            ]
            users_df = users_df.filter(
                users_df.metadataColumn("_metadata").file_path.isin(new_paths)
            )
            write_fn = self.users.add
        cast_exprs = (
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in self.kinds.items()
        )
        write_fn(users_df.selectExpr("bigint(id) AS user_id", *cast_exprs))
        yield True
        self.copied_files.write_text("\n".join(source_files))

    def of(self, df: DataFrame) -> DataFrame:
        """Look up the users referenced by a materialized DataFrame."""
        return self.users.read(only=build_batch_key_filter(df, "user_id"))

    def admit(self, shop: Shop, batch_df: DataFrame, version: int) -> DataFrame:
        """Return the rows of a materialized batch whose user exists. Buffer the rest and emit them once it does.

        The match results are published before use, so a replay is deterministic even if users have signed up since.
        """
        self.waiting.schema = batch_df.schema
        if not self.decided.has(version):
            with self.updated_from(shop) as users_changed:
                candidates_df = batch_df.selectExpr("*", "false AS has_waited")
                if users_changed:
                    candidates_df = candidates_df.unionByName(
                        self.waiting.read().selectExpr("*", "true AS has_waited")
                    )
                known_users_df = self.of(candidates_df).selectExpr(
                    "user_id", "true AS is_known"
                )
                self.decided.replace(
                    join_dimension(candidates_df, known_users_df, "user_id", "left"),
                    version,
                )
        flagged_df = self.decided.read()
        write_fn = (
            self.waiting.add
            if flagged_df.filter("has_waited").isEmpty()
            else self.waiting.replace
        )
        write_fn(
            flagged_df.filter("is_known IS NULL").select(batch_df.columns), version
        )
        return flagged_df.filter("is_known").select(batch_df.columns)
