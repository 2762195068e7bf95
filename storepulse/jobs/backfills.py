"""Build, rebuild and repair warehouse tables from stored history.

A rebuild overwrites only the date partitions in its period. An open-ended period is bounded by the
first or last date in the source, so partitions written only by the streaming jobs are preserved.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, unix_millis

from storepulse.functions.numbers import ColumnOrName, sum_money
from storepulse.functions.times import parse_time
from storepulse.operators.calendar import ALL_TIME, Period
from storepulse.plans import activity, coupons, dashboard, estimates, sales
from storepulse.plans.changes import DATABASE, build_user_level_history
from storepulse.plans.coupons import DEFAULT_RULE, CouponRule
from storepulse.plans.messages import filter_valid, decode_launches
from storepulse.plans.orders import (
    MATCH_TOLERANCE_MS,
    get_valid_orders,
    mask_orders,
    deduplicate_records,
)
from storepulse.session import materialize, run_concurrently
from storepulse.sources.tables import KeyedTable, TableScope
from storepulse.sources.warehouse import Warehouse


def _overwrite_date_partitions(
    table: KeyedTable,
    df: DataFrame,
    period: Period,
    source_df: DataFrame,
    *time_cols: ColumnOrName,
) -> None:
    """Overwrite the period's date partitions, bounding open ends by the range of ``time_cols`` in ``source_df``."""
    open_start = period.start == ALL_TIME.start
    open_end = period.end == ALL_TIME.end
    if table.exists() and (open_start or open_end):
        source_period = Period.spanning(source_df, *time_cols)
        if not source_period:
            return
        period = Period(
            source_period.start if open_start else period.start,
            source_period.end if open_end else period.end,
        )
    table.sync(df, TableScope(period))


def _quarantine(df: DataFrame, key: str, warehouse: Warehouse, name: str) -> None:
    warehouse.table_for(f"quarantine/{name}", df, [key]).insert(df)


def rebuild_daily_actives(
    launches: DataFrame, warehouse: Warehouse, period: Period = ALL_TIME
) -> None:
    """Write the first launch per device and date. Launches without a device ID are quarantined."""
    launches = launches.filter(period.holds("ts"))
    run_concurrently(
        warehouse.spark,
        lambda: _overwrite_date_partitions(
            warehouse.daily_actives,
            activity.get_first_launches(launches),
            period,
            launches,
            "ts",
        ),
        lambda: _quarantine(
            launches.filter("mid IS NULL").distinct(), "log_id", warehouse, "launches"
        ),
    )


def rebuild_activity_counts(warehouse: Warehouse) -> None:
    """Count the stored daily actives once, so that no poll of the dashboard has to."""
    warehouse.activity_counts.replace(
        dashboard.activity_counts(warehouse.daily_actives.read())
    )


def merge_launches(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge startup messages into the daily actives, and return the rows that this inserted or replaced."""
    table = warehouse.daily_actives
    incoming_df = materialize(
        activity.get_first_launches(filter_valid(decode_launches(messages))).select(
            table.columns
        )
    )
    changes_df = materialize(
        activity.get_daily_active_changes(
            table.read(table.keys_of(incoming_df)), incoming_df
        )
    )
    table.upsert(changes_df)
    return changes_df


def rebuild_device_sketches(
    launches: DataFrame, warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Write the period's device sketches and return the full table."""
    launches = launches.filter(period.holds("ts"))
    sketches_df = estimates.build_device_sketches(launches)
    table = warehouse.table_for("device_sketches", sketches_df, ["area"], "log_date")
    _overwrite_date_partitions(table, sketches_df, period, launches, "ts")
    return table.read()


def rebuild_coupon_alerts(
    events: DataFrame,
    warehouse: Warehouse,
    period: Period = ALL_TIME,
    rule: CouponRule = DEFAULT_RULE,
) -> None:
    """Write the period's alerts and delete stale ones, even if that leaves a date partition empty."""
    window_length = rule.windows.length
    events = events.filter(period.widen(before=window_length).holds("ts"))
    alerts_df = coupons.build_alerts(
        materialize(coupons.get_candidate_events(events, rule)), rule
    ).filter(period.holds("ts"))
    _overwrite_date_partitions(
        warehouse.coupon_alerts,
        alerts_df,
        period,
        events,
        "ts",
        col("ts") + window_length,
    )


def _get_undated_orders(orders: DataFrame) -> DataFrame:
    return mask_orders(
        deduplicate_records(orders.filter(parse_time("create_time").isNull()))
    )


def load_masked_orders(
    orders: DataFrame, warehouse: Warehouse, period: Period = ALL_TIME
) -> DataFrame:
    """Write typed orders with the recipient masked, and return the table. Undated orders are quarantined."""
    masked_df = mask_orders(
        get_valid_orders(orders.filter(period.touches("create_time"))).drop("created")
    )
    table = warehouse.table_for("masked_orders", masked_df, ["id"], "create_date")
    run_concurrently(
        warehouse.spark,
        lambda: _overwrite_date_partitions(
            table, masked_df, period, orders, parse_time("create_time")
        ),
        lambda: _quarantine(
            _get_undated_orders(orders), "id", warehouse, "masked_orders"
        ),
    )
    return table.read()


def rebuild_sales(
    orders: DataFrame,
    order_lines: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    period: Period = ALL_TIME,
) -> None:
    """Write the period's sales, with buyer ages calculated at ``as_of``. Undated orders are quarantined."""
    period_orders_df = orders.filter(period.touches("create_time"))
    if period != ALL_TIME:
        order_lines = _filter_lines_by_capture_time(order_lines, period_orders_df)
    sales_df = sales.build_sales(period_orders_df, order_lines, users, as_of)
    run_concurrently(
        warehouse.spark,
        lambda: _overwrite_date_partitions(
            warehouse.sales, sales_df, period, orders, parse_time("create_time")
        ),
        lambda: _quarantine(
            _get_undated_orders(orders), "id", warehouse, "sale_backfill"
        ),
    )


def _filter_lines_by_capture_time(
    order_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Prune the order line scan using the orders' capture time range, since lines have no date column."""
    capture_period = Period.spanning(orders, unix_millis("change_ts"))
    if not capture_period:
        return order_lines.limit(0)
    scan_period = capture_period.widen(MATCH_TOLERANCE_MS, MATCH_TOLERANCE_MS + 1)
    return order_lines.filter(
        f"change_ts BETWEEN timestamp_millis({scan_period.start}) AND timestamp_millis({scan_period.end})"
    )


def repair_sales(
    orders: DataFrame,
    order_lines: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Insert sales that are missing because the order and its line were captured too far apart.

    Returns, per date, the row counts before and after, and the count and total amount of inserted sales.
    """
    table = warehouse.sales
    scope = TableScope(period)
    expected_df = sales.with_buyer_attributes(
        sales.join_orders_and_lines(
            orders.filter(period.touches("create_time")), order_lines
        ),
        users,
        as_of,
    )
    missing_df = materialize(
        expected_df.join(table.read(scope), list(table.key), "left_anti").select(
            table.columns
        )
    )
    table.insert(missing_df)

    repair_totals_df = missing_df.groupBy("dt").agg(
        count("*").alias("repaired"), sum_money("amount").alias("repaired_amount")
    )
    summary_df = (
        table.read(scope)
        .groupBy("dt")
        .agg(count("*").alias("sales_after"))
        .join(repair_totals_df, "dt", "left")
    )
    return summary_df.fillna(0).selectExpr(
        "dt",
        "sales_after - repaired AS sales_before",
        "repaired",
        "sales_after",
        "repaired_amount",
    )


def rebuild_sales_grid(
    sales_df: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Write the dashboard's sales grid for the period and return the table."""
    sales_df = sales_df.filter(period.touches("dt"))
    table = warehouse.sales_grid
    _overwrite_date_partitions(
        table,
        sales.build_daily_sales_grid(sales_df, products),
        period,
        sales_df,
        parse_time("create_time"),
    )
    return table.read()


def rebuild_level_history(
    users: DataFrame, entries: DataFrame, warehouse: Warehouse, database: str = DATABASE
) -> DataFrame:
    """Write every user's level history and return the table."""
    return warehouse.store(
        "user_level_history",
        build_user_level_history(users, entries, database),
        ["user_id", "version_no"],
    )
