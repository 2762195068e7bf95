"""Batch commands: backfills, maintenance, reports and training."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from storepulse.cli.context import (
    DATABASE_OPTION,
    INPUT_OPTION,
    PERIOD_OPTIONS,
    RULE_OPTIONS,
    USER_TABLE_OPTIONS,
    WAREHOUSE_OPTION,
    Context,
    CommandGroup,
    Option,
    date_option,
)
from storepulse.jobs import backfills, reports
from storepulse.models import (
    abuse,
    anomalies,
    categories,
    churn,
    forecast,
    recommender,
    segments,
    vocabulary,
)
from storepulse.plans.dashboard import ACTIVE_METRIC
from storepulse.plans.orders import build_rfm_profiles
from storepulse.queries.catalog import discover_queries
from storepulse.sources.warehouse import STREAMED_TABLES

BACKFILL_GROUP = CommandGroup(
    "backfill", "rebuild a table from stored history", (INPUT_OPTION, WAREHOUSE_OPTION)
)
MAINTAIN_GROUP = CommandGroup(
    "maintain", "merge, repair, validate and compact", (WAREHOUSE_OPTION,)
)
REPORT_GROUP = CommandGroup("report", "answer the dashboard, or run a ready-made query")
TRAIN_GROUP = CommandGroup(
    "train",
    "train a model, and save it with its predictions and quality",
    (INPUT_OPTION, WAREHOUSE_OPTION),
)

REPORT_DATE_OPTION = date_option("--date", "the report date; today by default")
WEEK_OPTION = date_option("--week", "first day of the week to predict", required=True)
SEARCH_OPTIONS = (
    date_option("--date", "the date of the sales", required=True),
    Option("--keyword", "terms that the product name must contain", default=""),
    Option("--page", "the page, from 1", type=int, default=1),
    Option("--size", "rows per page", type=int, default=10),
)


@BACKFILL_GROUP.command(*PERIOD_OPTIONS)
def daily_actives(job: Context) -> None:
    """Rebuild the daily actives from stored launches."""
    backfills.rebuild_daily_actives(
        *job.read("startup_logs"), job.warehouse, job.period
    )


@MAINTAIN_GROUP.command()
def activity_counts(job: Context) -> None:
    """Count the stored daily actives for the dashboard, where no streaming job does."""
    backfills.rebuild_activity_counts(job.warehouse)


@BACKFILL_GROUP.command(*PERIOD_OPTIONS)
def device_sketches(job: Context) -> None:
    """Rebuild the daily device sketches per area."""
    backfills.rebuild_device_sketches(
        *job.read("startup_logs"), job.warehouse, job.period
    )


@BACKFILL_GROUP.command(*PERIOD_OPTIONS, *RULE_OPTIONS)
def coupon_alerts(job: Context) -> None:
    """Rebuild the coupon alerts from stored events."""
    backfills.rebuild_coupon_alerts(
        *job.read("event_logs"), job.warehouse, job.period, job.rule
    )


@BACKFILL_GROUP.command(*PERIOD_OPTIONS, *USER_TABLE_OPTIONS)
def sales(job: Context) -> None:
    """Rebuild the sales table from stored orders and order lines."""
    backfills.rebuild_sales(
        *job.read("order_info", "order_detail"),
        job.users(),
        job.warehouse,
        job.as_of,
        job.period,
    )


@BACKFILL_GROUP.command(*PERIOD_OPTIONS)
def sales_grid(job: Context) -> None:
    """Rebuild the dashboard's sales grid from the sales table."""
    backfills.rebuild_sales_grid(
        job.warehouse.sales.read(), *job.read("sku_info"), job.warehouse, job.period
    )


@BACKFILL_GROUP.command(*PERIOD_OPTIONS)
def masked_orders(job: Context) -> None:
    """Load stored orders with recipient PII masked."""
    backfills.load_masked_orders(*job.read("order_info"), job.warehouse, job.period)


@BACKFILL_GROUP.command(DATABASE_OPTION)
def level_history(job: Context) -> None:
    """Rebuild each user's level history."""
    backfills.rebuild_level_history(
        *job.read("user_info", "change_feed"), job.warehouse, job.arguments.database
    )


@MAINTAIN_GROUP.command(INPUT_OPTION)
def merge_launches(job: Context) -> None:
    """Merge stored startup messages into the daily actives."""
    backfills.merge_launches(*job.read("topic_messages"), job.warehouse).groupBy(
        "action"
    ).count().show()


@MAINTAIN_GROUP.command(INPUT_OPTION, *PERIOD_OPTIONS, *USER_TABLE_OPTIONS)
def repair_sales(job: Context) -> None:
    """Backfill the sales table with order lines that missed the 30-minute join window."""
    order_tables = job.read("order_info", "order_detail")
    repairs_by_date = backfills.repair_sales(
        *order_tables, job.users(), job.warehouse, job.as_of, job.period
    )
    repairs_by_date.selectExpr(
        "sum(repaired) AS repaired", "sum(repaired_amount) AS amount"
    ).show()


@MAINTAIN_GROUP.command(INPUT_OPTION)
def validate_topics(job: Context) -> None:
    """Validate stored topic messages and quarantine the invalid ones."""
    reports.validate_topics(*job.read("topic_messages"), job.warehouse).groupBy(
        "reason"
    ).count().show()


@MAINTAIN_GROUP.command(
    Option("table", "the table to copy", choices=STREAMED_TABLES),
    Option("--into", "a new folder", required=True),
)
def compact(job: Context) -> None:
    """Write a compacted copy of a streaming table, dropping superseded rows."""
    getattr(job.warehouse, job.arguments.table).compact_into(job.arguments.into)


def _print_response(responses: DataFrame | None) -> None:
    if responses is not None:
        print(responses.first()["response"])


@REPORT_GROUP.command(WAREHOUSE_OPTION, REPORT_DATE_OPTION)
def headlines(job: Context) -> None:
    """Store and print the active and new device counts for a date."""
    _print_response(reports.publish_headlines(job.warehouse, job.arguments.date))


@REPORT_GROUP.command(
    WAREHOUSE_OPTION,
    REPORT_DATE_OPTION,
    Option("--id", "the metric", default=ACTIVE_METRIC),
)
def hourly(job: Context) -> None:
    """Store and print the hourly chart comparing a date with the previous day."""
    _print_response(
        reports.publish_hourly(job.warehouse, job.arguments.id, job.arguments.date)
    )


@REPORT_GROUP.command(WAREHOUSE_OPTION, REPORT_DATE_OPTION)
def day(job: Context) -> None:
    """Print a date's totals and hourly chart using only the pre-aggregated counts."""
    _print_response(
        reports.get_daily_summary(job.warehouse, job.arguments.date).selectExpr(
            "to_json(struct(*)) AS response"
        )
    )


@REPORT_GROUP.command(WAREHOUSE_OPTION, *SEARCH_OPTIONS)
def grid(job: Context) -> None:
    """Search the sales grid, then store and print the total and one page of results."""
    args = job.arguments
    _print_response(
        reports.publish_grid_search_response(
            job.warehouse, args.date, args.keyword, args.page, args.size
        )
    )


@REPORT_GROUP.command(WAREHOUSE_OPTION, *SEARCH_OPTIONS)
def search(job: Context) -> None:
    """Search sales, then store and print the total, buyer shares and one page of results."""
    args = job.arguments
    _print_response(
        reports.publish_search_response(
            job.warehouse, args.date, args.keyword, args.page, args.size
        )
    )


@REPORT_GROUP.command(
    INPUT_OPTION,
    WAREHOUSE_OPTION,
    Option("--dictionary", "text file of further words, one per line"),
)
def relevance(job: Context) -> None:
    """Store the sales matching each saved search, ranked by relevance."""
    extra_words = (
        job.spark.read.text(job.arguments.dictionary).toDF("word")
        if job.arguments.dictionary
        else None
    )
    reports.publish_search_rankings(
        job.warehouse, *job.read("search_requests"), extra_words
    )


@REPORT_GROUP.command(
    Option(
        "name",
        "one of: %(choices)s",
        choices=sorted(discover_queries()),
        metavar="NAME",
    ),
    INPUT_OPTION,
    Option(
        "--output",
        "a new folder for the result in Parquet; without it, the first rows are printed",
    ),
)
def query(job: Context) -> None:
    """Run a predefined query over the raw tables."""
    result = discover_queries()[job.arguments.name](job.spark, job.arguments.input)
    if job.arguments.output:
        result.write.parquet(job.arguments.output)
    else:
        result.show()


def _train(
    job: Context, fit_predict: Callable[..., DataFrame], *inputs: object
) -> None:
    model_dir = job.warehouse.new_model_folder(job.arguments.command)
    fit_predict(*inputs, model_dir).write.parquet(f"{model_dir}/predictions")
    print(model_dir)


@TRAIN_GROUP.command(
    date_option(
        "--test-from", "verdicts from this date on only test the model", required=True
    )
)
def abuse_scores(job: Context) -> None:
    """Score devices for coupon abuse."""
    _train(
        job,
        abuse.score_devices,
        *job.read("startup_logs", "event_logs", "device_reviews"),
        job.arguments.test_from,
    )


@TRAIN_GROUP.command(WEEK_OPTION)
def device_churn(job: Context) -> None:
    """Predict which devices will be inactive for a week."""
    _train(job, churn.predict_churn, *job.read("startup_logs"), job.arguments.week)


@TRAIN_GROUP.command(WEEK_OPTION)
def hourly_forecast(job: Context) -> None:
    """Forecast hourly activity for a week."""
    _train(job, forecast.forecast_week, *job.read("startup_logs"), job.arguments.week)


@TRAIN_GROUP.command()
def buyer_segments(job: Context) -> None:
    """Cluster buyers by recency, frequency and spend."""
    _train(job, segments.segment_buyers, build_rfm_profiles(*job.read("order_info")))


@TRAIN_GROUP.command(
    date_option(
        "--before", "purchases from this date on only test the model", required=True
    )
)
def recommendations(job: Context) -> None:
    """Recommend ten products to each buyer."""
    _train(
        job,
        recommender.recommend_products,
        *job.read("order_info", "order_detail"),
        job.arguments.before,
    )


@TRAIN_GROUP.command(
    Option(
        "--test-suffix",
        "products whose id ends like this only test the model",
        default="7",
    )
)
def product_categories(job: Context) -> None:
    """Predict missing product categories in the catalogue."""
    is_holdout = col("sku_id").endswith(job.arguments.test_suffix)
    _train(job, categories.fill_categories, *job.read("sku_info"), is_holdout)


@TRAIN_GROUP.command()
def device_anomalies(job: Context) -> None:
    """Rank anomalous device-days."""
    _train(job, anomalies.rank_device_days, *job.read("startup_logs", "event_logs"))


@TRAIN_GROUP.command(
    Option(
        "--test-suffix",
        "dictionary entries whose id ends like this only test the result",
        default="7",
    )
)
def search_words(job: Context) -> None:
    """Propose words for the search dictionary; `report relevance --dictionary` takes the saved extension."""
    is_holdout = col("word_id").cast("string").endswith(job.arguments.test_suffix)
    _train(
        job,
        vocabulary.discover_words,
        *job.read("sku_titles", "search_words"),
        is_holdout,
    )
