"""Join streaming orders to their lines, enrich them with buyer attributes, and append to the sales table.

The first stage deduplicates orders and lines, keeping the first message of each. The second runs a
stream-stream join in Spark's state store. Neither reads the output of earlier batches.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from storepulse.operators.calendar import today
from storepulse.plans.messages import (
    SALE_FIELDS,
    filter_valid,
    decode_sale_parts,
    to_quarantine_rows,
)
from storepulse.plans.orders import MATCH_TOLERANCE_MS
from storepulse.plans.sales import (
    select_line_columns,
    select_order_columns,
    with_buyer_attributes,
    within_match_tolerance,
)
from storepulse.sources import files, topics
from storepulse.sources.users import UserSource
from storepulse.sources.warehouse import Warehouse
from storepulse.streaming.runner import RunOptions, Stage
from storepulse.streaming.state import batch_time, start_deduplication

# How far out of order messages may be on the broker before the streaming join drops them.
WATERMARK_DELAY = "30 minutes"
# Default number of salted join keys that an order's lines are spread over.
JOIN_SALT_BUCKETS = 4

_JOIN_INPUT_COLUMNS = (
    "topic",
    "message_id",
    "row_no",
    *SALE_FIELDS,
    "change_ts",
    "reason",
)


def join_order_streams(
    changelog: DataFrame,
    watermark_delay: str | None = WATERMARK_DELAY,
    tolerance_ms: int = MATCH_TOLERANCE_MS,
    salts: int = JOIN_SALT_BUCKETS,
) -> DataFrame:
    """Join a stream's orders and lines in either arrival order. The output ``sign`` is the product of their signs.

    If ``watermark_delay`` is set, Spark evicts a row from state once it can no longer match.
    """
    orders = select_order_columns(
        changelog.filter(col("topic") == topics.ORDERS), col("sign").alias("order_sign")
    )
    lines = select_line_columns(
        changelog.filter(col("topic") == topics.LINES), col("sign").alias("line_sign")
    )
    orders = orders.withColumn("order_salt", explode(sequence(lit(0), lit(salts - 1))))
    lines = lines.withColumn("line_salt", pmod(F.hash("order_detail_id"), lit(salts)))
    if watermark_delay:
        orders = orders.withWatermark("order_ts", watermark_delay)
        lines = lines.withWatermark("line_ts", watermark_delay)
    joined = lines.join(
        orders,
        expr("line_order_id = order_id AND line_salt = order_salt")
        & within_match_tolerance(tolerance_ms),
    )
    return joined.selectExpr(
        "* EXCEPT (order_salt, line_salt, order_sign, line_sign)",
        "order_sign * line_sign AS sign",
    )


def _get_salt_count(stage: Stage) -> int:
    """Return the salt count fixed on the stage's first run. Changing it would make lines miss their buffered orders."""
    requested_salts = stage.options.join_salts
    if requested_salts is not None and requested_salts < 1:
        raise ValueError("join_salts must be at least 1.")
    stored_salts = int(
        files.label(
            stage.spark, stage.state("salts"), str(requested_salts or JOIN_SALT_BUCKETS)
        )
    )
    if requested_salts not in (None, stored_salts):
        raise ValueError(
            f"This checkpoint was started with {stored_salts} join salts. Choose a new one to change them."
        )
    return stored_salts


def _start_sales_queries(
    messages: DataFrame,
    users: UserSource,
    warehouse: Warehouse,
    options: RunOptions,
    as_of: date | None,
    ordered: bool,
) -> list[StreamingQuery]:
    dedup_stage = Stage(warehouse.spark, "sale_intake", options, uses_state_store=True)
    join_stage = Stage(warehouse.spark, "sale_matching", options, uses_state_store=True)
    salts = _get_salt_count(join_stage)
    decoded = decode_sale_parts(messages)
    candidates = filter_valid(decoded) if ordered else decoded.filter("id IS NOT NULL")
    invalid_rows = to_quarantine_rows(decoded, hide_recipient=True)
    dedup_query, changelog = start_deduplication(
        dedup_stage,
        warehouse,
        candidates.select(*_JOIN_INPUT_COLUMNS),
        ["topic", "id"],
        invalid_rows,
    )
    joined = join_order_streams(
        filter_valid(changelog), WATERMARK_DELAY if ordered else None, salts=salts
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        net_changes = batch.groupBy(batch.drop("sign").columns).agg(
            F.sum("sign").alias("sign")
        )
        sales = with_buyer_attributes(
            net_changes.filter("sign > 0"), users(), as_of or today()
        )
        join_stage.preview(sales.select(warehouse.sales.columns))
        warehouse.sales.put(sales, removed=net_changes.filter("sign < 0"))

    return [
        dedup_query,
        join_stage.for_each_batch(
            joined.withColumn("revision", batch_time()), process_batch
        ),
    ]


def start_sales(
    messages: DataFrame,
    users: UserSource,
    warehouse: Warehouse,
    options: RunOptions,
    as_of: date | None = None,
) -> list[StreamingQuery]:
    """Build sales from order topics whose messages arrive in broker timestamp order.

    The first valid message of each order and line is kept, and is buffered for the join until it
    expires. Buyer ages are computed on ``as_of``, which defaults to today.
    """
    return _start_sales_queries(
        messages, users, warehouse, options, as_of, ordered=True
    )


def start_sales_in_any_order(
    messages: DataFrame,
    users: UserSource,
    warehouse: Warehouse,
    options: RunOptions,
    as_of: date | None = None,
) -> list[StreamingQuery]:
    """Build sales from order topics whose messages may arrive arbitrarily late.

    Join state never expires. The first message for each id is kept even if it is invalid. If an
    earlier message arrives late, the sales built from the message it supersedes are retracted.
    """
    return _start_sales_queries(
        messages, users, warehouse, options, as_of, ordered=False
    )
