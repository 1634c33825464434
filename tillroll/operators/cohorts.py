"""Monthly cohorts of first-time buyers: retention, realised value and churn over time.

Lines are first aggregated to one row per user and month. Subsequent windows are partitioned by user or
cohort, so their size is bounded by the number of months rather than by data volume.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from tillroll.functions.columns import day, month_start_sql, month_diff_sql, named_exprs
from tillroll.operators.features import HORIZON_DAYS
from tillroll.operators.orders import order_totals
from tillroll.sources.sales import Sales
from tillroll.storage.scratch import materialize

COHORT_CELL_KEY = ["cohort_month", "months_since_signup"]
COHORT_MONTH_SQL = "min(month) OVER (PARTITION BY user_id) AS cohort_month"


def user_months(sales: Sales, *user_columns: str) -> DataFrame:
    """Return one row per buyer and month with a valid line. Cohorts are based on first purchase, not sign-up."""
    lines = sales.lines().selectExpr(
        "user_id", f"{month_start_sql('created_at')} AS month", "cents"
    )
    monthly_spend = (
        lines.groupBy("user_id", "month")
        .agg(*named_exprs(cents="sum(cents)"))
        .selectExpr("*", COHORT_MONTH_SQL)
    )
    with_offset = monthly_spend.selectExpr(
        "*", f"{month_diff_sql('cohort_month', 'month')} AS months_since_signup"
    )
    return sales.of_known_users(with_offset, *user_columns)


def cohort_sizes(sales: Sales) -> DataFrame:
    """Count the first-time buyers in each month."""
    user_cohorts = (
        sales.lines()
        .groupBy("user_id")
        .agg(*named_exprs(cohort_month=month_start_sql("min(created_at)")))
    )
    return (
        sales.of_known_users(user_cohorts)
        .groupBy("cohort_month")
        .agg(*named_exprs(cohort_users="count(*)"))
    )


def active_users_per_cell(sales: Sales) -> DataFrame:
    """Count buyers per cohort and month offset. Counts are additive across disjoint sets of users."""
    return (
        user_months(sales)
        .groupBy(*COHORT_CELL_KEY)
        .agg(*named_exprs(active_users="count(*)"))
    )


def with_retention_rates(cells: DataFrame) -> DataFrame:
    """Add the cohort size (active users at offset 0) and retention rate to each cell."""
    cohort_size_sql = "max(if(months_since_signup = 0, active_users, NULL)) OVER (PARTITION BY cohort_month)"
    return cells.selectExpr("*", f"{cohort_size_sql} AS cohort_users").selectExpr(
        "*", "active_users / cohort_users AS retention_rate"
    )


def cohort_retention(sales: Sales) -> DataFrame:
    """Compute the share of each cohort that buys in each later month. Cells with no buyers are omitted."""
    return with_retention_rates(active_users_per_cell(sales))


def restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two versions of the retention mart, returning each cell's new values, previous count and change type."""
    previous = old.selectExpr(
        *COHORT_CELL_KEY,
        "active_users AS previous_active_users",
        "cohort_users AS previous_size",
    )
    change_type_sql = """CASE
        WHEN previous_size IS NULL THEN 'inserted'
        WHEN cohort_users IS NULL THEN 'deleted'
        WHEN active_users = previous_active_users AND cohort_users = previous_size THEN 'unchanged'
        ELSE 'updated'
    END"""
    return (
        new.join(previous, COHORT_CELL_KEY, "full")
        .select("*", *named_exprs(change_type=change_type_sql))
        .drop("previous_size")
    )


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """Pivot the stored retention mart for a heat map: equal-length arrays by month offset, null if no buyers."""
    last_offset = retention.selectExpr("max(months_since_signup)").scalar()
    rates = retention.groupBy("cohort_month").agg(
        *named_exprs(
            rate_at="map_from_entries(collect_list(struct(months_since_signup, retention_rate)))"
        )
    )
    return rates.withColumn("last_offset", last_offset).selectExpr(
        "cohort_month",
        "transform(sequence(0L, last_offset), months -> rate_at[months]) AS retention_rates",
    )


def cohort_value_by_channel(sales: Sales) -> DataFrame:
    """Compute activity and cumulative GMV per user by acquisition channel and cohort, for every month to date."""
    cells = materialize(
        user_months(sales, "traffic_source")
        .groupBy("traffic_source", "cohort_month", "month")
        .agg(*named_exprs(users="count(*)", cents="sum(cents)"))
    )
    cohorts = cells.groupBy("traffic_source", "cohort_month").agg(
        *named_exprs(
            cell_in="map_from_entries(collect_list(struct(month, struct(users, cents))))"
        )
    )
    month_spine = cohorts.withColumn(
        "last_month", cells.selectExpr("max(month)").scalar()
    ).selectExpr(
        "*",
        f"explode(sequence(0L, {month_diff_sql('cohort_month', 'last_month')})) AS months_since_signup",
    )
    cell_sql = "cell_in[add_months(cohort_month, int(months_since_signup))]"
    filled = month_spine.select(
        "traffic_source",
        *COHORT_CELL_KEY,
        *named_exprs(
            cohort_users="cell_in[cohort_month].users",
            active_users=f"coalesce({cell_sql}.users, 0)",
            cents=f"coalesce({cell_sql}.cents, 0)",
        ),
    )
    running_total_sql = "sum(cents) OVER (PARTITION BY traffic_source, cohort_month ORDER BY months_since_signup)"
    gmv_columns = named_exprs(
        gmv="cents / 100",
        cumulative_gmv_per_user=f"{running_total_sql} / 100 / cohort_users",
    )
    return filled.select("*", *gmv_columns).drop("cents")


def churn_rate_history(sales: Sales, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Compute existing buyers' churn and spend over the horizon following each past month-start cutoff.

    A line only affects the few cutoffs within one horizon before it, so lines are exploded to those cutoffs
    to avoid a cross join of users and months.
    """
    latest_date = sales.latest_date()
    last_cutoff = day(latest_date and latest_date - datetime.timedelta(horizon_days))
    first_cutoff_sql = f"add_months({month_start_sql(f'date_sub(date(created_at), {horizon_days + 1})')}, 1)"
    user_spend = (
        sales.lines()
        .groupBy(
            "user_id",
            *named_exprs(
                month=month_start_sql("created_at"), first_in_reach=first_cutoff_sql
            ),
        )
        .agg(*named_exprs(cents="sum(cents)"))
        .selectExpr("*", COHORT_MONTH_SQL)
    )
    # Lines in a user's first month affect no cutoff, so they get a null cutoff that is used to count cohort size.
    affected_cutoffs_sql = _month_starts_sql(
        "greatest(first_in_reach, add_months(cohort_month, 1))", "month"
    )
    per_cohort = (
        sales.of_known_users(user_spend)
        .selectExpr(
            "*",
            f"explode(if(month = cohort_month, array(date(NULL)), {affected_cutoffs_sql})) AS cutoff",
        )
        .groupBy("user_id", "cohort_month", "cutoff")
        .agg(*named_exprs(cents="sum(cents)"))
        .groupBy("cohort_month", "cutoff")
        .agg(*named_exprs(buyers="count(*)", cents="sum(cents)"))
    )
    later_cutoffs_sql = _month_starts_sql("add_months(cohort_month, 1)", last_cutoff)
    contributions = per_cohort.selectExpr(
        "buyers",
        "cents",
        "cutoff IS NOT NULL AS came_back",
        f"explode(if(cutoff IS NULL, {later_cutoffs_sql}, array(cutoff))) AS cutoff",
    )
    totals = contributions.groupBy("cutoff").agg(
        *named_exprs(
            users="sum(if(came_back, 0, buyers))",
            churned_users="sum(if(came_back, -buyers, buyers))",
            cents="coalesce(sum(if(came_back, cents, 0)), 0)",
        )
    )
    rates = named_exprs(
        churn_rate="try_divide(churned_users, users)",
        avg_future_spend="try_divide(cents / 100, users)",
    )
    return totals.filter(expr(f"cutoff <= {last_cutoff}")).select(
        "cutoff", "users", "churned_users", *rates
    )


def first_order_conversion(sales: Sales, within_days: int = 30) -> DataFrame:
    """Count accounts, buyers and buyers who converted within ``within_days``, per sign-up month and channel.

    An account whose first purchase predates its sign-up counts towards ``earlier_buyers``, not ``quick_buyers``.
    """
    first_purchases = (
        sales.lines()
        .groupBy("user_id")
        .agg(*named_exprs(first_date="date(min(created_at))"))
    )
    return (
        sales.accounts("traffic_source", "date(created_at) AS signup_date")
        .join(first_purchases, "user_id", "left")
        .groupBy(
            *named_exprs(signup_month=month_start_sql("signup_date")), "traffic_source"
        )
        .agg(
            *named_exprs(
                accounts="count(*)",
                buyers="count(first_date)",
                quick_buyers=f"count_if(datediff(first_date, signup_date) BETWEEN 0 AND {within_days})",
                earlier_buyers="count_if(first_date < signup_date)",
                conversion_rate="count(first_date) / count(*)",
            )
        )
    )


def second_order_curve(sales: Sales) -> DataFrame:
    """Estimate the cumulative share of buyers who have reordered, by days since first order (Kaplan-Meier).

    One-time buyers are right-censored at the latest date, so recently acquired buyers do not bias the curve
    downwards. The final unpartitioned windows hold at most one row per day of sales history.
    """
    # Spark applies the row_number limit in each task before the shuffle, so a very large account causes no skew.
    first_two_orders = (
        order_totals(sales.lines())
        .selectExpr(
            "user_id",
            "order_date",
            "row_number() OVER (PARTITION BY user_id ORDER BY order_date) AS nth",
        )
        .filter("nth <= 2")
    )
    end_date_sql = (
        f"if(count(*) = 2, date(max(order_date)), {day(sales.latest_date())})"
    )
    durations = first_two_orders.groupBy("user_id").agg(
        *named_exprs(
            days=f"bigint(datediff({end_date_sql}, date(min(order_date))))",
            came_back="count(*) = 2",
        )
    )
    by_day = (
        sales.of_known_users(durations)
        .groupBy("days")
        .agg(*named_exprs(ended="count(*)", repeats="count_if(came_back)"))
    )
    at_risk = by_day.selectExpr(
        "days", "sum(ended) OVER (ORDER BY days DESC) AS waiting", "repeats"
    )
    survival_probability = product(expr("1 - repeats / waiting")).over(
        Window.orderBy("days")
    )
    return at_risk.filter("repeats > 0").withColumn(
        "repeat_share", 1 - survival_probability
    )


def _month_starts_sql(start: str, end: str) -> str:
    """Build SQL for the array of month starts from ``start`` through ``end``, or null if the range is empty."""
    return f"if({start} <= {end}, sequence({start}, {end}, INTERVAL 1 MONTH), NULL)"
