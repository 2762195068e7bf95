"""Queries that build, search and report on the sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline

from storepulse.jobs import backfills, reports
from storepulse.operators.calendar import collect_distinct_dates
from storepulse.plans import baskets, relevance, sales, search
from storepulse.queries._setup import (
    AGE_AS_OF_DATE,
    read,
    create_scratch_run,
    load_sales,
    get_folder_topics,
)
from storepulse.session import materialize
from storepulse.sources.datasets import Datasets
from storepulse.sources.users import UserSource, make_user_source
from storepulse.sources.warehouse import SALES_GRID_SCHEMA, Warehouse
from storepulse.streaming.chains import start_changes_to_sales
from storepulse.streaming.sales import start_sales

_BUYER_COLUMNS = ("user_gender", "user_age", "user_level")
_ORDER_LINE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
)
_SALE_COLUMNS = (*_ORDER_LINE_COLUMNS, *_BUYER_COLUMNS, "sku_price", "sku_name", "dt")
_RESULT_COLUMNS = ("order_detail_id", "create_time", "user_id", "sku_id", "sku_name")


def _get_user_source(spark: SparkSession, folder: str) -> UserSource:
    return make_user_source(spark, Datasets(spark, folder).path("user_info"))


def _build_sales_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    backfills.rebuild_sales(
        *read(spark, folder, "order_info", "order_detail", "user_info"),
        warehouse,
        AGE_AS_OF_DATE,
    )
    return warehouse


def _load_sales_and_searches(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the sales for the searched dates, materialized for reuse, and the search requests."""
    searches = Datasets(spark, folder).read("search_requests")
    filtered_sales = load_sales(spark, folder).filter(
        col("dt").isin(collect_distinct_dates(searches, "search_date"))
    )
    return materialize(filtered_sales.select("dt", *_RESULT_COLUMNS)), searches


def _compute_search_shares(spark: SparkSession, folder: str, group: str) -> DataFrame:
    sales_with_groups = search.with_buyer_groups(load_sales(spark, folder))
    return search.compute_group_shares(
        search.count_matches(
            sales_with_groups, *read(spark, folder, "search_requests"), group
        ),
        group,
    )


def sale_detail_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the order and order line streams into the sales table and return its rows."""
    warehouse, options = create_scratch_run(spark)
    start_sales(
        Datasets(spark, sf_dir).stream("topic_messages"),
        _get_user_source(spark, sf_dir),
        warehouse,
        options,
        AGE_AS_OF_DATE,
    )
    return warehouse.sales.read().select(*_SALE_COLUMNS)


def change_feed_to_sale_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the CDC ingestion and sales streams together and return the sales table."""
    warehouse, options = create_scratch_run(spark)
    change_feed = Datasets(spark, sf_dir).stream("change_feed")
    start_changes_to_sales(
        change_feed,
        _get_user_source(spark, sf_dir),
        get_folder_topics(warehouse),
        warehouse,
        options,
        as_of=AGE_AS_OF_DATE,
    )
    return warehouse.sales.read().select(*_SALE_COLUMNS)


def sale_detail_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the sales table from stored orders, order lines and users, and return its rows."""
    return (
        _build_sales_warehouse(spark, sf_dir)
        .sales.read()
        .select(*_SALE_COLUMNS, "sku_num", "province_id")
    )


def late_sale_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add order lines missed by the join to the backfilled sales table and summarise the repair per date."""
    inputs = read(spark, sf_dir, "order_info", "order_detail", "user_info")
    return backfills.repair_sales(
        *inputs, _build_sales_warehouse(spark, sf_dir), AGE_AS_OF_DATE
    )


def order_line_interval_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored order lines captured within 30 minutes of their order, even if the buyer is unknown."""
    joined = sales.join_orders_and_lines(
        *read(spark, sf_dir, "order_info", "order_detail")
    )
    return joined.filter(sales.within_match_tolerance()).select(
        *_ORDER_LINE_COLUMNS, "order_ts", "line_ts"
    )


def enrich_with_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return denormalized sales enriched with buyer attributes, without writing a table."""
    return load_sales(spark, sf_dir).select(*_SALE_COLUMNS)


def sale_search_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run saved searches on the backfilled sales table and return each one's total and page row counts."""
    responses = reports.publish_search_responses(
        _build_sales_warehouse(spark, sf_dir), *read(spark, sf_dir, "search_requests")
    )
    return responses.select("search_id", "total", "page_rows")


def sale_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all sales matching each saved search, without pagination."""
    matches = search.matches(
        load_sales(spark, sf_dir), *read(spark, sf_dir, "search_requests")
    )
    return matches.select("search_id", *_RESULT_COLUMNS)


def sale_match_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the sales matching each saved search."""
    searches = Datasets(spark, sf_dir).read("search_requests")
    return search.totals(
        search.count_matches(load_sales(spark, sf_dir), searches), searches
    )


def sale_search_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requested page of results for each saved search."""
    return search.paginate_matches(*_load_sales_and_searches(spark, sf_dir)).drop("dt")


def sale_search_relevance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each saved search's results by the relevance of the product name to the keyword."""
    return relevance.rank_sales_by_relevance(
        *_load_sales_and_searches(spark, sf_dir)
    ).drop("dt")


def sale_gender_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of matching sales by buyer gender for each saved search."""
    return _compute_search_shares(spark, sf_dir, "gender")


def sale_age_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of matching sales by buyer age band for each saved search."""
    return _compute_search_shares(spark, sf_dir, "age_band")


def user_sku_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the dashboard's sales grid table and return its rows."""
    products = Datasets(spark, sf_dir).read("sku_info")
    return backfills.rebuild_sales_grid(
        load_sales(spark, sf_dir), products, Warehouse.scratch(spark)
    )


def sales_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run saved searches on the sales grid table and return the rows parsed from the responses."""
    warehouse, (products, searches) = Warehouse.scratch(spark), read(
        spark, sf_dir, "sku_info", "search_requests"
    )
    backfills.rebuild_sales_grid(load_sales(spark, sf_dir), products, warehouse)
    page = from_json(
        "response", f"detail ARRAY<STRUCT<row_no BIGINT, {SALES_GRID_SCHEMA}>>"
    )["detail"]
    rows = reports.publish_grid_search_responses(warehouse, searches).select(
        "search_id", "total", inline(page)
    )
    return rows.select("search_id", "row_no", "total", *warehouse.sales_grid.columns)


def sales_by_province(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum units sold per province and bin the totals for the dashboard map."""
    return sales.sum_units_by_province(
        load_sales(spark, sf_dir), *read(spark, sf_dir, "provinces")
    )


def category_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up daily sales at every level of the category hierarchy."""
    return sales.build_category_rollup(
        load_sales(spark, sf_dir), *read(spark, sf_dir, "sku_info")
    )


def top_products_by_province(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten best-selling products per province."""
    return sales.rank_top_products(
        load_sales(spark, sf_dir), *read(spark, sf_dir, "provinces", "sku_info")
    )


def brand_repurchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the buyers who repurchase a brand within a month."""
    return sales.compute_repurchase_metrics(
        load_sales(spark, sf_dir), *read(spark, sf_dir, "sku_info")
    )


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequently co-purchased products for each product."""
    return baskets.find_co_purchased_products(*read(spark, sf_dir, "order_detail"))


def frequent_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five products ordered together."""
    return baskets.bundles(*read(spark, sf_dir, "order_detail"))
