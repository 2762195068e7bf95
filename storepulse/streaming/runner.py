"""Start streaming queries and manage the state stored alongside Spark's checkpoint.

A watermark would drop logs that arrive hours late, so jobs retain keys in Spark's state store indefinitely
and write only what a batch changes. Data too large for a state row, such as a hot device's events, goes
in a history table partitioned by hour. Every step is idempotent, so batches are safe to replay.
"""

import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storepulse.functions.times import MIN_DATE_MS
from storepulse.plans.messages import to_quarantine_rows
from storepulse.session import SKEW_SETTINGS, cached, settings, run_concurrently
from storepulse.sources import files
from storepulse.sources.warehouse import Warehouse

DEFAULT_INTERVAL = "3 seconds"
PREVIEW_ROWS = 1000

QUERY_SETTINGS = {
    # No stage emits rows without new input, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Avoid spreading a small cached batch across all shuffle partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    **SKEW_SETTINGS,
}
STATE_SETTINGS = {
    # State grows with every new key, so keep it on disk and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_QUERY_START_LOCK = threading.Lock()

# Callback that receives a micro-batch and its id.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class RunOptions:
    """Options for running a streaming job.

    ``checkpoint`` is the directory for the progress and state of all its stages. ``interval``
    overrides the job's trigger interval. With ``drain``, each stage processes the available data and
    terminates before its query is returned. ``preview`` prints up to 1,000 result rows per batch.
    ``state_partitions`` sets the state store's partition count, which is fixed on the first run and
    defaults to the shuffle partition count. ``join_salts``, also fixed on the first run, spreads an
    order's lines over that many tasks, at the cost of one copy of each buffered order per salt.
    ``unload_state`` unloads a partition of an aggregation's state when its task ends, which saves
    memory but forces the next batch to reload it.
    """

    checkpoint: str
    interval: str | None = None
    drain: bool = False
    preview: bool = False
    state_partitions: int | None = None
    join_salts: int | None = None
    unload_state: bool = False


@dataclass(frozen=True)
class Stage:
    """A single streaming query within a job."""

    spark: SparkSession
    name: str
    options: RunOptions
    interval: str = DEFAULT_INTERVAL
    uses_state_store: bool = False

    def state(self, name: str) -> str:
        """Return a path under the stage's checkpoint. Its contents are reset along with the checkpoint."""
        return f"{self.options.checkpoint}/{self.name}/{name}"

    @property
    def identity(self) -> str:
        """A unique id that is stable for the lifetime of the stage's checkpoint."""
        return files.label(self.spark, self.state("identity"), uuid.uuid4().hex)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        drain = self.options.drain
        trigger = (
            {"availableNow": True}
            if drain
            else {"processingTime": self.options.interval or self.interval}
        )
        writer = writer.option("checkpointLocation", self.state("progress")).trigger(
            **trigger
        )
        conf_overrides = QUERY_SETTINGS | STATE_SETTINGS
        if self.uses_state_store and self.options.state_partitions:
            conf_overrides["spark.sql.shuffle.partitions"] = str(
                self.options.state_partitions
            )
        if self.uses_state_store and self.options.unload_state:
            conf_overrides["spark.sql.streaming.stateStore.unloadOnCommit"] = "true"
        # A query copies the session config on start, so the caller's settings can be restored immediately.
        with _QUERY_START_LOCK, settings(self.spark, conf_overrides):
            query = writer.start()
        if drain:
            query.awaitTermination()
        return query

    def for_each_batch(
        self, df: DataFrame, *handlers: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Cache each micro-batch and run the independent ``handlers`` on it concurrently."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive execution for stateful queries, but the handlers' joins need it for skewed keys.
            with cached(batch), settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                if self.uses_state_store:
                    # State is committed only if the whole batch is consumed, which the handlers do not guarantee.
                    batch.count()
                run_concurrently(
                    self.spark,
                    *(partial(handler, batch, batch_id) for handler in handlers),
                )

        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def quarantine(
        self, warehouse: Warehouse, hide_recipient: bool = False
    ) -> BatchHandler:
        """Return a handler that appends a decoded batch's invalid messages to the stage's quarantine table."""
        table = warehouse.quarantine(self.name)
        return lambda batch, _: table.append(to_quarantine_rows(batch, hide_recipient))

    def once(self, name: str, action: Callable[[], None]) -> None:
        """Run an idempotent setup action unless a previous run has completed it."""
        if not files.exists(self.spark, self.state(name)):
            action()
            files.make_folder(self.spark, self.state(name))

    def preview(self, df: DataFrame) -> None:
        """Print a batch's results if preview is enabled."""
        if self.options.preview:
            df.show(PREVIEW_ROWS, truncate=False)


class EventClock:
    """The high-water mark of the time a stage has processed, persisted as a directory name.

    It is advanced as the last step of a batch, so a replay covers the same time range.
    """

    def __init__(self, stage: Stage) -> None:
        self._spark = stage.spark
        self._folder = stage.state("clock")
        self.now = max(
            map(int, files.list_names(self._spark, self._folder)), default=MIN_DATE_MS
        )
        files.make_folder(self._spark, f"{self._folder}/{self.now}")

    def advance(self, now: int) -> None:
        """Mark everything up to ``now`` as processed."""
        if now > self.now:
            files.rename(
                self._spark, f"{self._folder}/{self.now}", f"{self._folder}/{now}"
            )
            self.now = now
