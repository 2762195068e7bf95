"""The denormalized sales table (one row per order line, with order and buyer attributes) and its reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
    substring,
    when,
)

from storepulse.functions.numbers import (
    amount,
    floor_div,
    line_amount,
    sum_money,
    quantity,
    total,
)
from storepulse.functions.times import age, date_part
from storepulse.operators.keyed import top_n_per_key
from storepulse.plans.orders import (
    MATCH_TOLERANCE_MS,
    get_valid_orders,
    deduplicate_records,
)
from storepulse.sources.datasets import CATEGORY_IDS

# Width, in units sold, of each colour band on the dashboard's province map.
MAP_BAND_UNITS = 100


def select_order_columns(orders: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the order columns used in the sales table."""
    return orders.select(
        col("id").alias("order_id"),
        "order_status",
        "create_time",
        "user_id",
        "province_id",
        date_part("create_time").alias("dt"),
        col("change_ts").alias("order_ts"),
        *extra_cols,
    )


def select_line_columns(lines: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the line columns used in the sales table. ``order_price`` and ``amount`` stay exact for aggregation."""
    return lines.select(
        col("id").alias("order_detail_id"),
        col("order_id").alias("line_order_id"),
        "sku_id",
        "sku_name",
        amount("order_price").cast("double").alias("sku_price"),
        amount("order_price").alias("order_price"),
        quantity("sku_num").alias("sku_num"),
        line_amount().alias("amount"),
        col("change_ts").alias("line_ts"),
        *extra_cols,
    )


def within_match_tolerance(tolerance_ms: int = MATCH_TOLERANCE_MS) -> Column:
    """Check whether a line was captured at most ``tolerance_ms`` before or after its order."""
    interval = f"INTERVAL {tolerance_ms} MILLISECONDS"
    return expr(
        f"line_ts >= order_ts - {interval} AND line_ts <= order_ts + {interval}"
    )


def join_orders_and_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join deduplicated lines to orders with a valid ``create_time``, regardless of the capture time gap."""
    return select_line_columns(deduplicate_records(lines)).join(
        select_order_columns(get_valid_orders(orders)), expr("line_order_id = order_id")
    )


def with_buyer_attributes(
    order_lines: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Add the buyer's gender, level and age on the ``as_of`` date. Rows with no matching user are dropped."""
    buyers = users.select(
        col("id").alias("user_id"),
        col("gender").alias("user_gender"),
        age("birthday", as_of).alias("user_age"),
        "user_level",
    )
    return order_lines.join(buyers, "user_id")


def build_sales(
    orders: DataFrame,
    lines: DataFrame,
    users: DataFrame,
    as_of: date,
    tolerance_ms: int = MATCH_TOLERANCE_MS,
) -> DataFrame:
    """Build the sales table from lines captured within ``tolerance_ms`` of their order and bought by a known user."""
    return with_buyer_attributes(
        join_orders_and_lines(orders, lines).filter(
            within_match_tolerance(tolerance_ms)
        ),
        users,
        as_of,
    )


def build_daily_sales_grid(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate daily quantity, order count and amount per buyer and product, and join the product attributes."""
    grouped = sales.filter("sku_id IS NOT NULL").groupBy(
        "dt", "user_id", "sku_id", "user_gender", "user_age", "user_level"
    )
    return grouped.agg(
        F.max("order_price").alias("order_price"),
        total("sku_num").alias("sku_num"),
        count_distinct("order_id").alias("order_count"),
        sum_money("amount").alias("order_amount"),
    ).join(products, "sku_id", "left")


def sum_units_by_province(sales: DataFrame, provinces: DataFrame) -> DataFrame:
    """Sum units sold per province and assign map bands. Unknown provinces are grouped into one row with a null ID."""
    province_sales = sales.groupBy(col("province_id").alias("sold_in")).agg(
        count("*").alias("sale_count"), F.sum("sku_num").alias("units")
    )
    by_province = provinces.join(
        province_sales, expr("province_id = sold_in"), "full"
    ).groupBy("province_id", "province_name")
    volumes = by_province.agg(
        total("sale_count").alias("sale_count"), total("units").alias("units")
    )
    return volumes.withColumn("band", floor_div("units", MAP_BAND_UNITS))


def build_category_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up daily units, amount, orders and buyers at every level of the category hierarchy."""
    categorized = sales.join(products.select("sku_id", *CATEGORY_IDS), "sku_id", "left")
    exploded = categorized.withColumn(
        "depth", explode(sequence(lit(0), lit(len(CATEGORY_IDS))))
    ).withColumns(
        {
            name: when(col("depth") > level, col(name))
            for level, name in enumerate(CATEGORY_IDS)
        }
    )
    # Each order has one buyer, so aggregating in two stages gives both distinct counts without expanding the rows.
    group_keys = ["dt", "depth", *CATEGORY_IDS]
    per_buyer = exploded.groupBy(*group_keys, "user_id").agg(
        F.sum("sku_num").alias("units"),
        F.sum("amount").alias("amount"),
        count_distinct("order_id").alias("orders"),
    )
    return per_buyer.groupBy(*group_keys).agg(
        total("units").alias("units"),
        sum_money("amount").alias("amount"),
        F.sum("orders").alias("order_count"),
        count("*").alias("buyers"),
    )


def rank_top_products(
    sales: DataFrame, provinces: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products per province, ranked by units sold and then by amount."""
    grouped = sales.dropna(subset=["province_id", "sku_id"]).groupBy(
        "province_id", "sku_id"
    )
    totals = grouped.agg(
        total("sku_num").alias("units"), sum_money("amount").alias("amount")
    )
    top_products = top_n_per_key(
        totals,
        ["province_id"],
        [desc("units"), desc("amount"), "sku_id"],
        limit,
        "product_rank",
    )
    enriched = top_products.join(provinces, "province_id").join(
        products, "sku_id", "left"
    )
    return enriched.select(
        "province_id",
        "product_rank",
        "province_name",
        "sku_id",
        "sku_name",
        "units",
        "amount",
    )


def compute_repurchase_metrics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the repeat rate and buyers with 1+, 2+ and 3+ orders per month, top-level category and brand."""
    brands = products.select("sku_id", "sku_category1_id", "sku_tm_id").dropna()
    sales_with_brand = sales.join(brands, "sku_id").withColumn(
        "order_month", substring("dt", 1, 7)
    )
    group_keys = ["order_month", "sku_category1_id", "sku_tm_id"]
    per_buyer = sales_with_brand.groupBy(*group_keys, "user_id").agg(
        count_distinct("order_id").alias("orders")
    )
    counts = per_buyer.groupBy(*group_keys).agg(
        count("*").alias("buyers"),
        count_if(col("orders") >= 2).alias("repeat_buyers"),
        count_if(col("orders") >= 3).alias("loyal_buyers"),
    )
    return counts.withColumn("repeat_rate", col("repeat_buyers") / col("buyers"))
