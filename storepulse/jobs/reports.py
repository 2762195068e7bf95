"""Compute dashboard responses from warehouse tables and store them for serving."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from storepulse.functions.times import DAY
from storepulse.operators.calendar import Period, collect_distinct_dates, today
from storepulse.plans import dashboard, messages, relevance, search
from storepulse.session import materialize
from storepulse.sources.tables import TableScope
from storepulse.sources.warehouse import Warehouse


def _build_report_date_df(warehouse: Warehouse, day: date) -> DataFrame:
    return warehouse.spark.range(1, numPartitions=1).select(
        lit(day.isoformat()).alias("report_date")
    )


def _publish(
    warehouse: Warehouse, name: str, responses_df: DataFrame, key: str
) -> DataFrame:
    responses_df = materialize(responses_df)
    warehouse.table_for(f"responses/{name}", responses_df, [key]).upsert(responses_df)
    return responses_df


def _publish_headlines(warehouse: Warehouse, metrics_df: DataFrame) -> DataFrame:
    return _publish(
        warehouse,
        "headlines",
        dashboard.build_headline_responses(metrics_df),
        "report_date",
    )


def get_daily_summary(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return active and new device counts and a day-over-day hourly chart for ``day`` (default: today).

    Reads at most 48 pre-aggregated counts and writes nothing, so the dashboard can poll it.
    """
    day = day or today()
    dates = [day.isoformat(), (day - timedelta(days=1)).isoformat()]
    return dashboard.build_day_summary(
        warehouse.activity_counts.read(TableScope(dates)), *dates
    )


def publish_headlines(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Store and return the headline response for ``day`` (default: today).

    Uses the pre-aggregated counts, falling back to the daily actives only if the counts table does not exist.
    """
    day = day or today()
    if warehouse.activity_counts.exists():
        return _publish_headlines(
            warehouse,
            dashboard.unpivot_headline_metrics(get_daily_summary(warehouse, day)),
        )
    history_df = warehouse.daily_actives.read(TableScope(Period.of_dates(last=day)))
    return _publish_headlines(
        warehouse,
        dashboard.compute_headline_totals(
            history_df, _build_report_date_df(warehouse, day)
        ),
    )


def publish_all_headlines(warehouse: Warehouse) -> DataFrame:
    """Store and return headline responses for every date from the first active date through the last."""
    daily_actives_df = warehouse.daily_actives.read()
    dates_df = dashboard.generate_report_dates(daily_actives_df)
    return _publish_headlines(
        warehouse, dashboard.compute_headline_totals(daily_actives_df, dates_df)
    )


def publish_hourly(
    warehouse: Warehouse, metric: str, day: date | None = None
) -> DataFrame | None:
    """Store and return the hourly response for ``day``, reading only two dates. Return None unless ``metric`` is ``dau``."""
    if metric != dashboard.ACTIVE_METRIC:
        return None
    day = day or today()
    daily_actives_df = warehouse.daily_actives.read(
        TableScope(Period.of_dates(day, day).widen(before=DAY))
    )
    return _publish(
        warehouse,
        "hourly",
        dashboard.build_hourly_responses(
            daily_actives_df, _build_report_date_df(warehouse, day)
        ),
        "report_date",
    )


def publish_all_hourly(warehouse: Warehouse) -> DataFrame:
    """Store and return hourly responses for every date from the first active date through the day after the last."""
    daily_actives_df = warehouse.daily_actives.read()
    responses_df = dashboard.build_hourly_responses(
        daily_actives_df,
        dashboard.generate_report_dates(daily_actives_df, days_after=1),
    )
    return _publish(warehouse, "hourly", responses_df, "report_date")


def _read_sales_for_searches(warehouse: Warehouse, searches: DataFrame) -> DataFrame:
    return warehouse.sales.read(
        TableScope(collect_distinct_dates(searches, "search_date"))
    )


def publish_search_responses(warehouse: Warehouse, searches: DataFrame) -> DataFrame:
    """Store and return one response per search, reading only the requested date partitions."""
    responses_df = search.build_search_responses(
        _read_sales_for_searches(warehouse, searches), searches
    )
    return _publish(warehouse, "searches", responses_df, "search_id")


def _build_search_df(
    warehouse: Warehouse, day: date, keyword: str, page: int, size: int
) -> DataFrame:
    """Build a single-row search request whose ID is a hash of its parameters."""
    parameters = {
        "search_date": day.isoformat(),
        "keyword": keyword,
        "start_page": page,
        "page_size": size,
    }
    request_df = warehouse.spark.range(1, numPartitions=1).withColumns(
        {name: lit(value) for name, value in parameters.items()}
    )
    return request_df.select(xxhash64(*parameters).alias("search_id"), *parameters)


def publish_search_response(
    warehouse: Warehouse, day: date, keyword: str = "", page: int = 1, size: int = 10
) -> DataFrame:
    """Store and return the response to a single search."""
    return publish_search_responses(
        warehouse, _build_search_df(warehouse, day, keyword, page, size)
    )


def publish_grid_search_responses(
    warehouse: Warehouse, searches: DataFrame
) -> DataFrame:
    """Store and return one response per sales grid search, reading only the requested date partitions."""
    grid_df = warehouse.sales_grid.read(
        TableScope(collect_distinct_dates(searches, "search_date"))
    )
    return _publish(
        warehouse,
        "grid_searches",
        search.build_grid_responses(grid_df, searches),
        "search_id",
    )


def publish_grid_search_response(
    warehouse: Warehouse, day: date, keyword: str = "", page: int = 1, size: int = 10
) -> DataFrame:
    """Store and return the response to a single sales grid search."""
    return publish_grid_search_responses(
        warehouse, _build_search_df(warehouse, day, keyword, page, size)
    )


def publish_search_rankings(
    warehouse: Warehouse, searches: DataFrame, extra_words: DataFrame | None = None
) -> DataFrame:
    """Store and return each search's sales ranked by relevance. ``extra_words`` extends the dictionary."""
    ranked_df = relevance.rank_sales_by_relevance(
        _read_sales_for_searches(warehouse, searches), searches, extra_words
    )
    return warehouse.store(
        "search_rankings", ranked_df, ["search_id", "relevance_rank"]
    )


def validate_topics(topic_messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine invalid messages, store pass/fail counts per topic, and return the quarantine table."""
    validated_df = messages.validate(topic_messages)
    # Keep only invalid payloads, so the parsed result is cheap to materialize and reuse for both outputs.
    results_df = materialize(
        validated_df.withColumn("payload", when(isnotnull("reason"), col("payload")))
    )
    counts_df = results_df.groupBy("topic").agg(
        count_if(isnull("reason")).alias("passed"), count("reason").alias("failed")
    )
    warehouse.store("topic_validation", counts_df, ["topic"])
    quarantine = warehouse.quarantine("topic_validation")
    quarantine.append(messages.to_quarantine_rows(results_df))
    return quarantine.read()
