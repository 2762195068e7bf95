"""Schemas and readers for the shop's raw tables, each stored as a Parquet file or folder ``<name>.parquet``."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storepulse.sources import files

# Columns of the shop database's order tables. All are ingested as strings.
ORDER_FIELDS = (
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
)
LINE_FIELDS = (
    "id",
    "order_id",
    "sku_name",
    "sku_id",
    "order_price",
    "img_url",
    "sku_num",
)
CATEGORY_IDS = ("sku_category1_id", "sku_category2_id", "sku_category3_id")
CATEGORY_NAMES = ("sku_category1_name", "sku_category2_name", "sku_category3_name")


def string_columns_ddl(*names: str) -> str:
    """Return a DDL fragment that declares the given columns as STRING."""
    return ", ".join(f"{name} STRING" for name in names)


_LOG_DDL = f"log_id BIGINT, ts BIGINT, {string_columns_ddl('mid', 'uid', 'app_id', 'area', 'os', 'log_type')}"

SCHEMAS = {
    "raw_logs": "request_id BIGINT, received_at TIMESTAMP, payload STRING",
    "change_feed": (
        f"entry_id BIGINT, {string_columns_ddl('db_name', 'table_name', 'entry_type', 'event_type')}, "
        "change_ts TIMESTAMP, row_data ARRAY<ARRAY<STRUCT<col_name: STRING, col_value: STRING>>>"
    ),
    # row_no distinguishes messages produced from the same CDC entry. It is null for all other messages.
    "topic_messages": "message_id BIGINT, row_no INT, broker_ts TIMESTAMP, payload STRING, topic STRING",
    "startup_logs": f"{_LOG_DDL}, {string_columns_ddl('channel', 'app_version')}",
    "event_logs": f"{_LOG_DDL}, {string_columns_ddl('event_id', 'page_id', 'next_page_id', 'item_id')}",
    "order_info": f"{string_columns_ddl(*ORDER_FIELDS)}, change_ts TIMESTAMP",
    "order_detail": f"{string_columns_ddl(*LINE_FIELDS)}, change_ts TIMESTAMP",
    "user_info": string_columns_ddl(
        "id", "login_name", "user_level", "birthday", "gender"
    ),
    "sku_info": string_columns_ddl(
        "sku_id", "spu_id", "sku_name", "sku_tm_id", *CATEGORY_IDS, *CATEGORY_NAMES
    ),
    "device_reviews": "mid STRING, reviewed_at TIMESTAMP, is_abuse BOOLEAN",
    "provinces": "province_id STRING, province_name STRING",
    "search_requests": "search_id BIGINT, search_date STRING, keyword STRING, start_page INT, page_size INT",
    "sku_titles": "title_id BIGINT, sku_id STRING, title STRING",
    "search_words": "word_id BIGINT, word STRING",
    "phrase_searches": "search_id BIGINT, search_date STRING, keyword STRING",
}

# Tables with JSON payloads, mapped to their unique id columns. They are expensive to parse,
# yet compress so well that their files can yield fewer tasks than there are cores.
_JSON_TABLES = {"raw_logs": "request_id", "topic_messages": "message_id"}
_BYTES_PER_TASK = 128 << 20
# When grouped by device or by item and window, rows expand to roughly 50x their Parquet size.
PARTITION_BYTES = 4 << 20


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream."""
    # By default Spark skips files whose modification time is a week behind, such as a restored backlog.
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d", **options)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@dataclass(frozen=True)
class Datasets:
    """Reader for the raw tables in one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self._spread(
            name, self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of incoming files."""
        # A glob pattern lets the path match either a single file or a folder.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return self._spread(
            name, read_file_stream(self.spark, pattern, SCHEMAS[name], files_per_batch)
        )

    def partitions(self, *names: str) -> int:
        """Return a shuffle partition count that keeps partition size bounded as these tables grow."""
        paths = [self.path(name) for name in names]
        size = sum(
            files.get_file_count_and_size(self.spark, path)[1]
            for path in paths
            if files.exists(self.spark, path)
        )
        return max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(size / PARTITION_BYTES),
        )

    def _spread(self, name: str, rows: DataFrame) -> DataFrame:
        if name not in _JSON_TABLES:
            return rows
        cores = self.spark.sparkContext.defaultParallelism
        file_count, size = files.get_file_count_and_size(self.spark, self.path(name))
        # Don't repartition for an empty folder, which gives no estimate of future micro-batch sizes.
        return (
            rows.repartition(cores, _JSON_TABLES[name])
            if 0 < file_count + size // _BYTES_PER_TASK < cores
            else rows
        )
