"""Output table definitions. Each table is stored in its own folder under the warehouse root."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from storepulse.session import create_scratch_folder
from storepulse.sources.datasets import (
    CATEGORY_IDS,
    CATEGORY_NAMES,
    ORDER_FIELDS,
    string_columns_ddl,
)
from storepulse.sources.tables import JournalTable, KeyedTable, Snapshots

_LOG_STRING_DDL = string_columns_ddl("mid", "uid", "app_id", "area", "os", "log_type")
_LOG_TIME_DDL = "ts BIGINT, log_date STRING, log_hour STRING"

DAILY_ACTIVE_SCHEMA = f"log_id BIGINT, {_LOG_STRING_DDL}, channel STRING, app_version STRING, {_LOG_TIME_DDL}"
ACTIVITY_COUNT_SCHEMA = "log_date STRING, log_hour STRING, hour_dau BIGINT, hour_new_mid BIGINT, dau BIGINT, new_mid BIGINT"
DEVICE_SCHEMA = (
    "mid STRING, known BOOLEAN, first_date STRING, first_ts BIGINT, log_id BIGINT, "
    + string_columns_ddl("channel", "area", "os")
)
EVENT_SCHEMA = (
    f"message_id BIGINT, {_LOG_STRING_DDL}, {string_columns_ddl('event_id', 'page_id', 'next_page_id', 'item_id')}, "
    f"{_LOG_TIME_DDL}, payload_digest BINARY"
)
ALERT_SCHEMA = (
    "doc_id STRING, mid STRING, uids ARRAY<STRING>, item_ids ARRAY<STRING>, events ARRAY<STRING>, "
    "event_count BIGINT, window_end BIGINT, ts BIGINT, log_date STRING"
)
SESSION_SCHEMA = (
    "mid STRING, start_ts BIGINT, end_ts BIGINT, event_count BIGINT, accounts BIGINT, coupons BIGINT, "
    "item_clicks BIGINT, entry_page_id STRING, exit_page_id STRING, entry_log_id BIGINT, exit_log_id BIGINT, "
    "end_date STRING"
)
TRENDING_ITEM_SCHEMA = "window_end BIGINT, item_rank INT, item_id STRING, devices BIGINT, click_count BIGINT, log_date STRING"
SALE_SCHEMA = (
    f"{string_columns_ddl('order_detail_id', 'order_id', 'order_status', 'create_time', 'user_id', 'sku_id')}, "
    "user_gender STRING, user_age INT, user_level STRING, sku_price DOUBLE, sku_name STRING, dt STRING, "
    "sku_num BIGINT, province_id STRING, order_price DECIMAL(18,2), amount DECIMAL(38,2)"
)
SALES_GRID_SCHEMA = (
    f"{string_columns_ddl('dt', 'user_id', 'sku_id', 'user_gender')}, user_age INT, user_level STRING, "
    f"order_price DECIMAL(18,2), {string_columns_ddl('sku_name', 'sku_tm_id', *CATEGORY_IDS, *CATEGORY_NAMES, 'spu_id')}, "
    "sku_num BIGINT, order_count BIGINT, order_amount DECIMAL(38,2)"
)
ORDER_STATE_SCHEMA = f"{string_columns_ddl(*ORDER_FIELDS)}, other_columns MAP<STRING, STRING>, entry_id BIGINT, row_no INT, deleted BOOLEAN"
UNMATCHED_SCHEMA = "kind STRING, row_id STRING, order_id STRING, expired_at TIMESTAMP, change_ms BIGINT, change_date STRING"
OVERDUE_ORDER_SCHEMA = "order_id STRING, user_id STRING, expire_time STRING, paid_late BOOLEAN, expire_date STRING"
PROVINCE_REVENUE_SCHEMA = (
    "create_date STRING, province_id STRING, province_name STRING, order_count BIGINT, buyers BIGINT, "
    "amount DECIMAL(38,2)"
)
QUARANTINE_SCHEMA = "arrival_date STRING, topic STRING, message_id BIGINT, row_no INT, reason STRING, payload STRING"

# Tables that accumulate small files from streaming writes.
STREAMED_TABLES = (
    "daily_actives",
    "activity_counts",
    "devices",
    "events",
    "coupon_alerts",
    "instant_alerts",
    "sessions",
    "trending_items",
    "sales",
    "order_states",
    "unmatched",
    "overdue_orders",
    "province_revenue",
)


@dataclass(frozen=True)
class Warehouse:
    """The output tables under ``root``. A streaming job and its backfill write the same table."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared folder. It is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    @property
    def daily_actives(self) -> KeyedTable:
        """The first app launch per device and date."""
        return self.table("daily_actives", DAILY_ACTIVE_SCHEMA, ["mid"], "log_date")

    @property
    def activity_counts(self) -> Snapshots:
        """Active and new device counts per date and hour. The dashboard polls only these counts."""
        return Snapshots(
            self.spark,
            self.path("activity_counts"),
            ACTIVITY_COUNT_SCHEMA,
            date_column="log_date",
        )

    @property
    def devices(self) -> KeyedTable:
        """All devices, either flagged as ``known`` from historical data or recorded with their first launch."""
        return self.table("devices", DEVICE_SCHEMA, ["mid"])

    @property
    def events(self) -> JournalTable:
        """Typed events, deduplicated by payload."""
        key = ["log_date", "payload_digest"]
        return JournalTable(
            self.spark,
            self.path("events"),
            EVENT_SCHEMA,
            key,
            "log_date",
            order=["message_id"],
        )

    @property
    def coupon_alerts(self) -> KeyedTable:
        """One coupon alert per device and minute of event time."""
        return self.table("coupon_alerts", ALERT_SCHEMA, ["doc_id"], "log_date")

    @property
    def instant_alerts(self) -> KeyedTable:
        """One coupon alert per device and minute of arrival time, timestamped when it was raised."""
        return self.table("instant_alerts", ALERT_SCHEMA, ["doc_id"], "log_date")

    @property
    def sessions(self) -> KeyedTable:
        """Device sessions, partitioned by end date so that open sessions are in recent partitions."""
        return self.table("sessions", SESSION_SCHEMA, ["mid", "start_ts"], "end_date")

    @property
    def trending_items(self) -> Snapshots:
        """The most clicked items per window."""
        return Snapshots(
            self.spark,
            self.path("trending_items"),
            TRENDING_ITEM_SCHEMA,
            date_column="log_date",
        )

    @property
    def sales(self) -> KeyedTable:
        """The denormalized sales table."""
        return self.table("sales", SALE_SCHEMA, ["order_detail_id"], "dt")

    @property
    def sales_grid(self) -> KeyedTable:
        """Daily purchases per buyer and product, with the columns shown in the dashboard grid."""
        return self.table("sales_grid", SALES_GRID_SCHEMA, ["user_id", "sku_id"], "dt")

    @property
    def order_states(self) -> JournalTable:
        """The latest state of each order. Tombstones are kept so that a late update cannot restore a deleted order."""
        sort_cols = ["entry_id", "row_no"]
        return JournalTable(
            self.spark,
            self.path("order_states"),
            ORDER_STATE_SCHEMA,
            ["id"],
            order=sort_cols,
            descending=True,
        )

    @property
    def unmatched(self) -> KeyedTable:
        """Orders and order lines that timed out waiting for a join match."""
        return self.table(
            "unmatched", UNMATCHED_SCHEMA, ["kind", "row_id"], "change_date"
        )

    @property
    def overdue_orders(self) -> KeyedTable:
        """Orders that were still awaiting payment at their deadline."""
        return self.table(
            "overdue_orders", OVERDUE_ORDER_SCHEMA, ["order_id"], "expire_date"
        )

    @property
    def province_revenue(self) -> Snapshots:
        """Order count, buyer count and revenue per date and province."""
        return Snapshots(
            self.spark,
            self.path("province_revenue"),
            PROVINCE_REVENUE_SCHEMA,
            date_column="create_date",
        )

    def quarantine(self, job_name: str) -> JournalTable:
        """Return the table of messages that a job rejected."""
        key = ["arrival_date", "topic", "message_id", "row_no"]
        return JournalTable(
            self.spark,
            self.path(f"quarantine/{job_name}"),
            QUARANTINE_SCHEMA,
            key,
            "arrival_date",
        )

    def table(
        self, name: str, schema: str, key: Sequence[str], date_column: str | None = None
    ) -> KeyedTable:
        """Return a table with one row per ``key``, or per date and ``key`` if it is partitioned by date."""
        return KeyedTable(
            self.spark,
            self.path(name),
            schema,
            [date_column, *key] if date_column else key,
            date_column,
        )

    def table_for(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        date_column: str | None = None,
    ) -> KeyedTable:
        """Return a table with the schema of ``df``."""
        schema = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        return self.table(name, schema, key, date_column)

    def store(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        date_column: str | None = None,
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and read it back."""
        table = self.table_for(name, df, key, date_column)
        table.sync(df)
        return table.read()

    def new_model_folder(self, name: str) -> str:
        """Return a unique path for the next version of a model and its reports. Earlier versions are retained."""
        return self.path(
            f"models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )

    def path(self, name: str) -> str:
        """Return the path of a table or folder."""
        return f"{self.root}/{name}"
