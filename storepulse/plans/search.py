"""Dashboard sales search by date and product keyword. Evaluates any number of searches in one batch."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from storepulse.functions.numbers import percent
from storepulse.operators.ordered import with_rank
from storepulse.session import materialize, run_concurrently

PAGE_ORDER = ("create_time", "order_detail_id")
GRID_ORDER = ("user_id", "sku_id")
CHART_GROUPS = ("gender", "age_band")


def with_buyer_groups(sales: DataFrame) -> DataFrame:
    """Add the ``gender`` and ``age_band`` columns used by the dashboard's pie charts."""
    age = col("user_age")
    age_band = (
        when(age < 20, "under_20").when(age <= 30, "20_to_30").when(age > 30, "over_30")
    )
    gender = when(col("user_gender").isin("M", "F"), col("user_gender"))
    return sales.withColumns(
        {
            "gender": gender.otherwise("unknown"),
            "age_band": age_band.otherwise("unknown"),
        }
    )


def matches(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each search to the sales on its date whose product name contains every keyword term.

    Matching is literal and case-insensitive. A blank keyword matches every sale on that date.
    """
    terms = array_distinct(
        array_remove(split(lower(coalesce("keyword", lit(""))), r"\s+"), "")
    )
    normalized_sales = sales.withColumn("_name", lower(coalesce("sku_name", lit(""))))
    join_condition = expr(
        "dt = search_date AND forall(_terms, term -> contains(_name, term))"
    )
    return normalized_sales.join(
        searches.withColumn("_terms", terms), join_condition
    ).drop("_name", "_terms")


def count_matches(sales: DataFrame, searches: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``sale_count`` per search and group. Pre-aggregates by product name to avoid matching every sale."""
    matched_counts = matches(
        sales.groupBy("dt", "sku_name", *group_cols).count(), searches
    )
    return matched_counts.groupBy("search_id", *group_cols).agg(
        F.sum("count").alias("sale_count")
    )


def totals(counts: DataFrame, searches: DataFrame) -> DataFrame:
    """Sum the output of ``count_matches`` into a ``total`` per search, using 0 for searches with no matches."""
    search_totals = counts.groupBy("search_id").agg(F.sum("sale_count").alias("total"))
    return (
        searches.select("search_id")
        .join(search_totals, "search_id", "left")
        .fillna({"total": 0})
    )


def compute_group_shares(counts: DataFrame, group_col: str) -> DataFrame:
    """Aggregate the output of ``count_matches`` by ``group_col``, with each group's percentage of the search total."""
    group_counts = counts.groupBy("search_id", group_col).agg(
        F.sum("sale_count").alias("sale_count")
    )
    with_total = group_counts.withColumn(
        "whole", F.sum("sale_count").over(Window.partitionBy("search_id"))
    )
    return with_total.select(
        *group_counts.columns, percent("sale_count", "whole").alias("share_percent")
    )


def _with_page_bounds(searches: DataFrame) -> DataFrame:
    """Keep searches with valid pagination and add the row offset (``skip``) and last row number (``last``)."""
    page_size = col("page_size").cast("bigint")
    return searches.filter("start_page >= 1 AND page_size >= 1").withColumns(
        {
            "skip": (col("start_page") - 1) * page_size,
            "last": col("start_page") * page_size,
        }
    )


def paginate_matches(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the requested page for each search, with each sale's ``row_no`` in the full result set.

    Per-second match counts identify the time range that contains the page. Only sales in that
    range are sorted, so a deep page costs no more than the first.
    """
    paged_searches = _with_page_bounds(searches)
    counts_per_second = (
        matches(sales, paged_searches)
        .groupBy(*paged_searches.columns, "create_time")
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy("search_id").orderBy("create_time")
    )
    page_seconds = counts_per_second.withColumn("through", running_count).filter(
        "through > skip AND through - count < last"
    )
    time_ranges = page_seconds.groupBy(*paged_searches.columns).agg(
        F.min("create_time").alias("opens"),
        F.max("create_time").alias("closes"),
        F.min(col("through") - col("count")).alias("earlier"),
    )
    candidates = matches(sales, time_ranges).filter(
        "create_time BETWEEN opens AND closes"
    )
    ranked = with_rank(candidates, ["search_id"], PAGE_ORDER, "place").withColumn(
        "row_no", expr("earlier + place")
    )
    return ranked.filter("row_no > skip AND row_no <= last").select(
        "search_id", "row_no", *sales.columns
    )


def build_search_responses(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Build one JSON ``response`` per search with the ``total``, gender and age shares, and the requested page."""
    counts, page_rows = run_concurrently(
        sales.sparkSession,
        lambda: materialize(
            count_matches(with_buyer_groups(sales), searches, *CHART_GROUPS)
        ),
        lambda: paginate_matches(sales, searches),
    )
    sorted_rows = sort_array(collect_list(struct("row_no", *sales.columns)))
    sections = [page_rows.groupBy("search_id").agg(sorted_rows.alias("detail"))]
    for group_col in CHART_GROUPS:
        option = struct(
            col(group_col).alias("name"),
            col("share_percent").alias("value"),
            "sale_count",
        )
        sections.append(
            compute_group_shares(counts, group_col)
            .groupBy("search_id")
            .agg(sort_array(collect_list(option)).alias(group_col))
        )
    results = reduce(
        lambda acc, section: acc.join(section, "search_id", "left"),
        sections,
        totals(counts, searches),
    )

    def build_chart(group_col: str) -> Column:
        return struct(
            lit(group_col).alias("title"), coalesce(group_col, array()).alias("options")
        )

    detail = coalesce("detail", array())
    response = struct(
        "total",
        array(*map(build_chart, CHART_GROUPS)).alias("stats"),
        detail.alias("detail"),
    )
    return results.select(
        "search_id",
        "total",
        size(detail).cast("bigint").alias("page_rows"),
        to_json(response).alias("response"),
    )


def build_grid_responses(grid: DataFrame, searches: DataFrame) -> DataFrame:
    """Build one JSON ``response`` per sales grid search with the ``total`` and the page rows as ``detail``.

    Only the keys of matching rows are counted and sorted. Full rows are joined back for the requested pages only.
    """
    key_cols = ["dt", *GRID_ORDER]
    matched_keys = materialize(matches(grid, searches).select("search_id", *key_cols))
    ranked = with_rank(matched_keys, ["search_id"], GRID_ORDER, "row_no").join(
        _with_page_bounds(searches), "search_id"
    )
    page_rows = grid.join(
        ranked.filter("row_no > skip AND row_no <= last"), key_cols
    ).groupBy("search_id")
    details = page_rows.agg(
        sort_array(collect_list(struct("row_no", *grid.columns))).alias("detail")
    )
    results = totals(matched_keys.withColumn("sale_count", lit(1)), searches).join(
        details, "search_id", "left"
    )
    response = struct("total", coalesce("detail", array()).alias("detail"))
    return results.select(
        "search_id",
        "total",
        to_json(response, {"ignoreNullFields": "false"}).alias("response"),
    )
