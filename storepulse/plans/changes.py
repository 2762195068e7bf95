"""Change data capture (CDC): extract row images and derive order and user history from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    isnull,
    map_filter,
    posexplode,
    struct,
    transform,
    unix_millis,
    when,
)

from storepulse.functions.masking import mask_recipient_columns
from storepulse.functions.payloads import last_wins_map
from storepulse.functions.times import date_text, parse_time
from storepulse.operators.keyed import first_row_per_key, join_aggregated
from storepulse.operators.ordered import (
    SAMPLED,
    with_preceding_aggregates,
    time_slice,
    with_previous_row,
)
from storepulse.session import materialize
from storepulse.sources.datasets import ORDER_FIELDS

DATABASE = "shop"
ORDER_TABLE = "order_info"
LINE_TABLE = "order_detail"
USER_TABLE = "user_info"

UPSERT_EVENT_TYPES = ("INSERT", "UPDATE")
DML_EVENT_TYPES = (*UPSERT_EVENT_TYPES, "DELETE")

# Changes are applied in commit order, regardless of delivery order.
COMMIT_ORDER = ("entry_id", "row_no")


def filter_change_entries(
    entries: DataFrame, database: str, tables: Sequence[str], event_types: Sequence[str]
) -> DataFrame:
    """Return the row-level CDC entries for the given database, tables and event types."""
    return entries.filter(
        (col("db_name") == database)
        & (col("entry_type") == "ROWDATA")
        & col("table_name").isin(*tables)
        & col("event_type").isin(*event_types)
    )


def explode_row_images(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per changed row, with a 1-based ``row_no`` and a column-to-value ``image`` map."""
    named_cells = transform(
        "row_data",
        lambda cells: F.filter(cells, lambda cell: cell["col_name"].isNotNull()),
    )
    row_maps = transform(named_cells, lambda cells: last_wins_map(cells, "col_name"))
    images = entries.select("*", posexplode(row_maps).alias("row_no", "image")).filter(
        isnotnull("image")
    )
    return images.withColumn("row_no", col("row_no") + 1).drop("row_data")


def extract_table_changes(
    entries: DataFrame,
    table: str,
    event_types: Sequence[str],
    fields: Sequence[str],
    database: str = DATABASE,
) -> DataFrame:
    """Return one table's deduplicated row changes, with ``id`` and ``fields`` as columns."""
    images = explode_row_images(
        filter_change_entries(entries, database, [table], event_types)
    )
    field_exprs = (f"image['{name}'] AS {name}" for name in ("id", *fields))
    return (
        images.selectExpr(*COMMIT_ORDER, "event_type", "change_ts", *field_exprs)
        .filter("id IS NOT NULL")
        .distinct()
    )


def build_initial_order_states(orders: DataFrame) -> DataFrame:
    """Convert the order snapshot to initial states that precede the CDC feed, masking recipient columns."""
    return (
        orders.withColumns(mask_recipient_columns())
        .dropDuplicates(["id"])
        .selectExpr(
            *ORDER_FIELDS,
            "CAST(map() AS MAP<STRING, STRING>) AS other_columns",
            "CAST(NULL AS BIGINT) AS entry_id",
            "CAST(NULL AS INT) AS row_no",
            "false AS deleted",
        )
    )


def order_states(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Return the masked order state after each change. Columns added to the source go to ``other_columns``."""
    images = explode_row_images(
        filter_change_entries(entries, database, [ORDER_TABLE], DML_EVENT_TYPES)
    )
    extra_columns = map_filter("image", lambda name, _: ~name.isin(*ORDER_FIELDS))
    states = images.withColumn("other_columns", extra_columns).selectExpr(
        *(f"image['{name}'] AS {name}" for name in ORDER_FIELDS),
        "other_columns",
        *COMMIT_ORDER,
        "event_type = 'DELETE' AS deleted",
    )
    return states.filter("id IS NOT NULL").withColumns(mask_recipient_columns())


def _extract_user_changes(
    entries: DataFrame, fields: Sequence[str], database: str
) -> DataFrame:
    """Return each user change with its resulting ``state``: a struct of ``fields``, or null after a delete."""
    return extract_table_changes(
        entries, USER_TABLE, DML_EVENT_TYPES, fields, database
    ).selectExpr(
        "id AS user_id",
        *COMMIT_ORDER,
        "change_ts",
        f"IF(event_type = 'DELETE', NULL, struct({', '.join(fields)})) AS state",
    )


def build_user_level_history(
    users: DataFrame, entries: DataFrame, database: str = DATABASE
) -> DataFrame:
    """Build an SCD Type 2 history of user levels, with a version number and validity interval per row."""
    initial_states = users.selectExpr("id AS user_id", "struct(user_level) AS state")
    changes = materialize(_extract_user_changes(entries, ["user_level"], database))
    with_previous = with_previous_row(
        changes, ["user_id"], COMMIT_ORDER, SAMPLED, ["state"]
    )
    transitions = with_previous.join(
        initial_states.toDF("user_id", "initial"), "user_id", "left"
    ).filter("state IS DISTINCT FROM IF(previous IS NULL, initial, previous.state)")

    # A transition closes the current version (the count of versions opened so far) and, unless it is a delete, opens the next.
    timeline = materialize(
        transitions.select(changes.columns).unionByName(
            initial_states, allowMissingColumns=True
        )
    )
    version_count_agg = (F.sum, isnotnull("state").cast("int"))
    with_version_counts = with_preceding_aggregates(
        timeline, ["user_id"], COMMIT_ORDER, SAMPLED, opened=version_count_agg
    )
    boundaries = with_version_counts.fillna({"opened": 0}).selectExpr(
        "*", "stack(2, opened, false, opened + 1, true) AS (number, opens)"
    )
    valid_boundaries = boundaries.filter("IF(opens, state IS NOT NULL, number > 0)")
    return valid_boundaries.groupBy(
        "user_id", col("number").cast("int").alias("version_no")
    ).agg(
        expr("max(state.user_level) FILTER (WHERE opens) AS user_level"),
        expr("max(change_ts) FILTER (WHERE opens) AS valid_from"),
        expr(
            "min_by(change_ts, struct(entry_id, row_no)) FILTER (WHERE NOT opens) AS valid_to"
        ),
    )


def join_buyers_as_of_order(
    entries: DataFrame, users: DataFrame, database: str = DATABASE
) -> DataFrame:
    """Join each order inserted in the CDC feed to its buyer's level and gender as of just before the insert."""
    inserts = extract_table_changes(
        entries, ORDER_TABLE, ["INSERT"], ["user_id"], database
    )
    orders = first_row_per_key(inserts, ["id"], COMMIT_ORDER).selectExpr(
        "user_id", *COMMIT_ORDER, "id AS order_id"
    )
    user_changes = _extract_user_changes(
        entries, ["user_level", "gender"], database
    ).drop("change_ts")
    timeline = with_preceding_aggregates(
        materialize(orders.unionByName(user_changes, allowMissingColumns=True)),
        ["user_id"],
        COMMIT_ORDER,
        SAMPLED,
        latest=(F.max, when(isnull("order_id"), struct(*COMMIT_ORDER, "state"))),
    )
    initial_states = users.selectExpr(
        "id AS user_id", "struct(user_level, gender) AS initial"
    )
    enriched_orders = timeline.filter("order_id IS NOT NULL").join(
        initial_states, "user_id", "left"
    )
    return enriched_orders.withColumn(
        "buyer", expr("IF(latest IS NULL, initial, latest.state)")
    ).selectExpr(
        "order_id",
        "user_id",
        "buyer IS NOT NULL AS user_known",
        "buyer.user_level",
        "buyer.gender AS user_gender",
    )


def compute_status_transitions(
    entries: DataFrame, database: str = DATABASE
) -> DataFrame:
    """Count order status transitions and compute their exact median, 90th percentile and maximum wait times."""
    changes = extract_table_changes(
        entries, ORDER_TABLE, UPSERT_EVENT_TYPES, ["order_status"], database
    ).filter("order_status IS NOT NULL")
    statuses = materialize(
        changes.select(
            "id", *COMMIT_ORDER, "order_status", unix_millis("change_ts").alias("ms")
        )
    )
    with_previous = with_previous_row(
        statuses, ["id"], COMMIT_ORDER, SAMPLED, ["order_status"]
    )
    status_changes = materialize(
        with_previous.filter(
            "order_status IS DISTINCT FROM previous.order_status"
        ).drop("previous")
    )
    transitions = with_previous_row(
        status_changes, ["id"], COMMIT_ORDER, SAMPLED, ["order_status", "ms"]
    ).selectExpr(
        "previous.order_status AS from_status",
        "order_status AS to_status",
        "ms - previous.ms AS wait",
    )

    transition_keys = ["from_status", "to_status"]
    histogram = materialize(
        transitions.filter("from_status IS NOT NULL")
        .groupBy(*transition_keys, "wait")
        .count()
    )
    totals = histogram.groupBy(*transition_keys).agg(
        F.sum("count").alias("transitions")
    )
    ranked = with_preceding_aggregates(
        histogram,
        transition_keys,
        ["wait"],
        time_slice("wait"),
        faster=(F.sum, col("count")),
    )
    cumulative_counts = join_aggregated(ranked, totals, transition_keys).withColumn(
        "reached", expr("coalesce(faster, 0) + count")
    )
    return cumulative_counts.groupBy(*transition_keys, "transitions").agg(
        expr("min(wait) FILTER (WHERE 2 * reached >= transitions) AS median_ms"),
        expr("min(wait) FILTER (WHERE 10 * reached >= 9 * transitions) AS p90_ms"),
        F.max("wait").alias("max_ms"),
    )


def compute_payment_deadlines(
    entries: DataFrame, database: str = DATABASE
) -> DataFrame:
    """Return each ``deadline`` set by an unpaid order insert, and whether it is ``missed`` given the changes so far.

    Only the deadline from an order's first insert can be missed. Supports batch and streaming input.
    """
    images = explode_row_images(
        filter_change_entries(entries, database, [ORDER_TABLE], UPSERT_EVENT_TYPES)
    )
    fields = {
        name: col("image")[name]
        for name in ("id", "order_status", "user_id", "expire_time")
    }
    is_insert = col("event_type") == "INSERT"
    is_settled = col("order_status").isin("paid", "cancelled")
    changes = images.withColumns(fields).filter(
        isnotnull("id") & (is_insert | is_settled)
    )
    deadline = when(
        is_insert & (col("order_status") == "unpaid"), parse_time("expire_time")
    )
    orders = (
        changes.withColumn("deadline", deadline)
        .groupBy("id")
        .agg(
            F.min(
                when(
                    is_insert,
                    struct(*COMMIT_ORDER, "deadline", "user_id", "expire_time"),
                )
            ).alias("placed"),
            F.min(when(is_settled, col("change_ts"))).alias("settled_at"),
            F.max(when(col("order_status") == "paid", col("change_ts"))).alias(
                "paid_at"
            ),
            collect_set("deadline").alias("deadlines"),
        )
    )
    return orders.withColumn("deadline", explode("deadlines")).select(
        col("id").alias("order_id"),
        *("deadline", "placed.user_id", "placed.expire_time"),
        expr(
            "deadline <=> placed.deadline AND nvl(settled_at > timestamp_millis(deadline), true) AS missed"
        ),
        expr("nvl(paid_at > timestamp_millis(deadline), false) AS paid_late"),
        date_text("deadline").alias("expire_date"),
    )
