"""Link analysis across devices, accounts, phones and orders for fraud investigation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    size,
    sort_array,
    struct,
)

from storepulse.functions.masking import mask_phones, normalize_phone_number
from storepulse.functions.numbers import amount, floor_div
from storepulse.functions.times import DAY
from storepulse.operators.graph import (
    label_connected_components,
    find_k_core,
    find_nearest_sources,
)
from storepulse.operators.keyed import join_aggregated, semi_join_on_keys
from storepulse.operators.ordered import as_of
from storepulse.operators.similarity import find_similar_sets
from storepulse.plans.coupons import (
    COUPON,
    DEFAULT_RULE,
    CouponRule,
    split_ranges_by_account,
    find_alert_ranges,
)
from storepulse.plans.orders import get_valid_orders
from storepulse.session import materialize


def build_device_account_edges(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct device-account pairs seen in launches or events."""
    return (
        launches.select("mid", "uid")
        .union(events.select("mid", "uid"))
        .dropna()
        .distinct()
    )


def find_fraud_rings(edges: DataFrame) -> DataFrame:
    """Group devices and accounts into connected components (rings), each identified by its smallest device id."""
    edges = materialize(edges)
    # Contract each account into its smallest device id, so only shared accounts remain as edges.
    representatives = edges.groupBy("uid").agg(F.min("mid").alias("node"))
    labels = label_connected_components(
        join_aggregated(edges, representatives, "uid").selectExpr(
            "mid AS a", "node AS b"
        )
    )
    devices = edges.selectExpr(
        "'device' AS node_kind", "mid AS node_id", "mid AS node"
    ).distinct()
    nodes = devices.union(representatives.selectExpr("'account'", "uid", "node")).join(
        labels, "node", "left"
    )
    members = materialize(
        nodes.select("node_kind", "node_id", coalesce("label", "node").alias("ring_id"))
    )
    ring_sizes = members.groupBy("ring_id").agg(
        count_if(col("node_kind") == "device").alias("ring_devices"),
        count_if(col("node_kind") == "account").alias("ring_accounts"),
    )
    return join_aggregated(members, ring_sizes, "ring_id").select(
        *members.columns, "ring_devices", "ring_accounts"
    )


def compute_distance_to_abuse(edges: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the hop count from each device and account to the nearest device confirmed as abusive."""
    device_node = "named_struct('node_kind', 'device', 'node_id', mid)"
    account_node = "named_struct('node_kind', 'account', 'node_id', uid)"
    distances = find_nearest_sources(
        edges.selectExpr(f"{device_node} AS a", f"{account_node} AS b"),
        verdicts.filter("is_abuse").selectExpr(f"{device_node} AS node"),
    )
    return distances.selectExpr("node.*", "hops", "source.node_id AS source_mid")


def _filter_coupon_events(events: DataFrame) -> DataFrame:
    return events.filter(col("event_id") == COUPON).dropna(subset=["mid", "uid"])


def find_coupon_cores(
    events: DataFrame, min_accounts: int = 3, min_devices: int = 2
) -> DataFrame:
    """Return the coupon graph's k-core edges, requiring ``min_accounts`` per device and ``min_devices`` per account."""
    edges = (
        _filter_coupon_events(events)
        .groupBy("mid", "uid")
        .agg(count_distinct("log_id").alias("coupons"))
    )
    core = find_k_core(edges, {"mid": min_accounts, "uid": min_devices})
    device_degrees = core.groupBy("mid").agg(count("*").alias("device_accounts"))
    account_degrees = core.groupBy("uid").agg(count("*").alias("account_devices"))
    with_degrees = join_aggregated(
        join_aggregated(core, device_degrees, "mid"), account_degrees, "uid"
    )
    return with_degrees.select(*core.columns, "device_accounts", "account_devices")


def find_similar_devices(
    events: DataFrame, min_similarity: float = 0.5, min_accounts: int = 3
) -> DataFrame:
    """Find all device pairs whose sets of coupon accounts have a similarity of at least ``min_similarity``."""
    device_accounts = (
        _filter_coupon_events(events)
        .selectExpr("mid AS owner", "uid AS member")
        .distinct()
    )
    return find_similar_sets(device_accounts, min_similarity, min_accounts).toDF(
        "mid_a", "mid_b", "shared_accounts", "similarity"
    )


def find_shared_phones(orders: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Find delivery phone numbers shared by at least ``min_accounts`` accounts. Only masked numbers are returned."""
    order_phones = (
        orders.select(
            "id", "user_id", normalize_phone_number("consignee_tel").alias("phone")
        )
        .dropna()
        .distinct()
    )
    per_account = order_phones.groupBy("phone", "user_id").agg(
        F.min("id").alias("first_id"), count("*").alias("orders")
    )
    per_phone = per_account.groupBy("phone").agg(
        F.min("first_id").alias("first_order_id"),
        sort_array(collect_list("user_id")).alias("user_ids"),
        F.sum("orders").alias("order_count"),
    )
    shared_phones = per_phone.filter(size("user_ids") >= min_accounts)
    return shared_phones.select(
        "first_order_id",
        mask_phones("phone").alias("masked_tel"),
        "user_ids",
        "order_count",
    )


def find_orders_after_alerts(
    candidates: DataFrame,
    orders: DataFrame,
    rule: CouponRule = DEFAULT_RULE,
    horizon_ms: int = DAY,
) -> DataFrame:
    """Find orders placed at most ``horizon_ms`` after an alerting window that involved their buyer.

    To avoid a range join between orders and windows, both are merged into one timeline per account,
    along which the latest window and the running count of flagged devices are carried forward.
    """
    alert_ranges = materialize(
        split_ranges_by_account(find_alert_ranges(candidates, rule), candidates, rule)
    )
    windows = alert_ranges.select("uid", "mid", rule.windows.each_end().alias("at"))
    account_windows = windows.groupBy("uid", "at").agg(
        struct("at", F.min("mid").alias("mid")).alias("window")
    )

    # A device is flagged from a window's end through the horizon. Trim overlaps to avoid double counting.
    periods = windows.groupBy(
        "uid", "mid", floor_div("at", horizon_ms).alias("period")
    ).agg(F.min("at").alias("begins"), (F.max("at") + horizon_ms + 1).alias("ends"))
    trimmed_start = greatest(
        "begins", lag("ends").over(Window.partitionBy("uid", "mid").orderBy("period"))
    )
    deltas = periods.withColumn("begins", trimmed_start).selectExpr(
        "uid", "stack(2, begins, 1, ends, -1) AS (at, step)"
    )

    valid_orders = get_valid_orders(
        semi_join_on_keys(
            orders, alert_ranges.selectExpr("uid AS user_id"), ["user_id"]
        )
    )
    enriched_orders = as_of(
        valid_orders.selectExpr(
            "user_id AS uid", "created AS at", "id AS order_id", "total_amount"
        ),
        account_windows.unionByName(deltas, allowMissingColumns=True),
        ["uid"],
        "at",
        latest=(F.max, col("window")),
        alert_devices=(F.sum, col("step")),
    )
    return enriched_orders.filter("alert_devices > 0").select(
        "order_id",
        col("uid").alias("user_id"),
        "latest.mid",
        col("latest.at").alias("window_end"),
        "alert_devices",
        amount("total_amount").alias("total_amount"),
    )
