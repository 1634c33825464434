"""Exact streaming distinct counts: sessions per funnel stage, events per day and buyers per month.

Each job deduplicates a batch against previously seen keys and adds the new counts to a small totals table.
Counts are never recomputed from scratch.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from tillroll.functions.columns import (
    month_start_sql,
    named_exprs,
    null_safe_join_condition,
)
from tillroll.functions.joins import build_batch_key_filter
from tillroll.operators import funnel
from tillroll.parallel import run_parallel
from tillroll.sources.sales import LINE_INPUT_COLUMNS
from tillroll.storage.scratch import Scratch
from tillroll.storage.table import Table
from tillroll.streaming.job import StreamJob, add_to_totals, compute_running_totals

STAGE_COUNTS_SCHEMA = ", ".join(f"{column} bigint" for column in funnel.COUNT_COLUMNS)


def first_seen_in_batch_sql(condition: str = "true") -> str:
    """Build a streaming SQL aggregate that is true in the first batch where a group has a row matching ``condition``.

    In a stream, ``now()`` is the batch timestamp, which Spark checkpoints and reuses when it replays the batch.
    Only equality is tested, so it is safe if the clock moves backwards. Unlike ``dropDuplicates``, this
    partially aggregates rows before the shuffle, so a hot key does not overload a single task.
    """
    timestamp_sql = f"if({condition}, now(), NULL)"
    return f"(min({timestamp_sql}) <=> now() AND max({timestamp_sql}) <=> now())"


class PurchaseFunnelStream(StreamJob):
    """Updates the funnel mart as click events arrive. The state store holds one row per session."""

    name = "purchase_funnel"
    source = "web_events"
    output_mode = "update"

    @cached_property
    def totals(self) -> Table:
        rates_schema = ", ".join(f"{rate} double" for rate in funnel.RATES)
        return self.table(
            "totals",
            f"traffic_source string, browser string, {STAGE_COUNTS_SCHEMA}, {rates_schema}",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        flag_exprs = {
            column: first_seen_in_batch_sql(condition)
            for column, condition in funnel.COUNT_CONDITIONS.items()
        }
        return (
            df.groupBy(*funnel.SESSION_KEY)
            .agg(*named_exprs(**flag_exprs))
            .drop("session_id")
        )

    def apply(self, batch_df: DataFrame, version: int, scratch: Scratch) -> None:
        counts_df = compute_running_totals(
            self.totals,
            scratch.keep(_count_first_occurrences(batch_df, funnel.CHANNEL_COLUMNS)),
            funnel.CHANNEL_COLUMNS,
            version,
        )
        self.totals.replace(funnel.with_conversion_rates(counts_df), version)

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.totals.as_sql()}"


class MonthlyActiveUsersStream(StreamJob):
    """Maintains the distinct buyer count per month.

    Each user's purchase months are stored in a table, and a batch reads only the rows for its own users.
    """

    name = "monthly_active_users"
    source = "order_items"

    @cached_property
    def months(self) -> Table:
        return self.table("months", "user_id bigint, month date", sorted_by="user_id")

    @cached_property
    def totals(self) -> Table:
        return self.table("totals", "month date, active_users bigint")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*LINE_INPUT_COLUMNS, "created_at")

    def apply(self, batch_df: DataFrame, version: int, scratch: Scratch) -> None:
        active_df = (
            self.sales.with_items(batch_df)
            .lines()
            .select("user_id", *named_exprs(month=month_start_sql("created_at")))
        )
        matched_df = self.accounts.admit(
            self.shop, scratch.keep(active_df.distinct()), version
        )
        seen_df = self.months.read(
            before=version, only=build_batch_key_filter(matched_df, "user_id")
        )
        self.months.add(
            matched_df.distinct().join(seen_df, active_df.columns, "left_anti"), version
        )
        increments_df = (
            self.months.last_batch()
            .groupBy("month")
            .agg(*named_exprs(active_users="count(*)"))
        )
        add_to_totals(self.totals, increments_df, ["month"], version)

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.totals.as_sql()}"


class DailyFunnelStream(StreamJob):
    """Maintains event and funnel stage counts per day and traffic source. Late events update their event date.

    One key per event is too much for the state store, and past days are rarely accessed. Seen events and
    sessions are stored in tables instead, and a batch reads only the ID and date ranges it touches.
    """

    name = "daily_funnel"
    source = "web_events"
    day = ["event_date", "traffic_source"]
    session_day = ["event_date", *funnel.SESSION_KEY]

    @cached_property
    def events(self) -> Table:
        return self.table("events", "id bigint, event_date date, traffic_source string")

    @cached_property
    def sessions(self) -> Table:
        fields = [
            *(f"{column} string" for column in funnel.SESSION_KEY),
            *(f"{column} boolean" for column in funnel.COUNT_COLUMNS),
        ]
        return self.table("sessions", f"event_date date, {', '.join(fields)}")

    @cached_property
    def totals(self) -> Table:
        counts_schema = f"event_count bigint, {STAGE_COUNTS_SCHEMA}"
        return self.table(
            "totals", f"event_date date, traffic_source string, {counts_schema}"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "id", "date(created_at) AS event_date", *funnel.SESSION_KEY, "event_type"
        )

    def apply(self, batch_df: DataFrame, version: int, scratch: Scratch) -> None:
        run_parallel(
            self.spark,
            lambda: self._record_events(batch_df, version),
            lambda: self._record_sessions(batch_df, version),
        )
        event_counts_df = (
            self.events.last_batch()
            .groupBy(*self.day)
            .agg(*named_exprs(event_count="count(*)"))
        )
        session_counts_df = _count_first_occurrences(
            self.sessions.last_batch(), self.day
        )
        add_to_totals(
            self.totals,
            event_counts_df.unionByName(session_counts_df, allowMissingColumns=True),
            self.day,
            version,
        )

    def result_sql(self) -> str:
        return f"SELECT * FROM {self.totals.as_sql()}"

    def _record_events(self, batch_df: DataFrame, version: int) -> None:
        seen_df = self.events.read(
            before=version, only=build_batch_key_filter(batch_df, "id")
        )
        self.events.add(
            batch_df.select("id", *self.day)
            .distinct()
            .join(seen_df, "id", "left_anti"),
            version,
        )

    def _record_sessions(self, batch_df: DataFrame, version: int) -> None:
        """Append a row for each session that reaches a stage for the first time that day, flagging the new stages."""
        flag_exprs = {
            column: f"bool_or(({condition}) IS TRUE)"
            for column, condition in funnel.COUNT_CONDITIONS.items()
        }
        current_df = batch_df.groupBy(*self.session_day).agg(*named_exprs(**flag_exprs))
        previous_df = (
            self.sessions.read(
                before=version, only=build_batch_key_filter(batch_df, *self.session_day)
            )
            .groupBy(*self.session_day)
            .agg(
                *named_exprs(
                    **{column: f"bool_or({column})" for column in funnel.COUNT_COLUMNS}
                )
            )
        )
        first_seen_df = (
            current_df.alias("now")
            .join(
                previous_df.alias("before"),
                null_safe_join_condition("now", "before", self.session_day),
                "left",
            )
            .selectExpr(
                *(f"now.{column}" for column in self.session_day),
                *(
                    f"now.{column} AND before.{column} IS NOT TRUE AS {column}"
                    for column in funnel.COUNT_COLUMNS
                ),
            )
        )
        self.sessions.add(
            first_seen_df.filter(" OR ".join(funnel.COUNT_COLUMNS)), version
        )


def _count_first_occurrences(
    first_seen_df: DataFrame, group_columns: list[str]
) -> DataFrame:
    return first_seen_df.groupBy(*group_columns).agg(
        *named_exprs(
            **{column: f"count_if({column})" for column in funnel.COUNT_COLUMNS}
        )
    )
