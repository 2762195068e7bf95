"""Parquet tables whose writes can be retried after a failure without losing or duplicating rows.

Plain Parquet has no MERGE, and rewriting a date partition for every micro-batch is neither cheap nor
safe. These tables are therefore append-only and resolve duplicate keys at read time (merge-on-read).
Each table supports one writer at a time.
"""

import secrets
import time
from collections.abc import Callable, Collection, Container, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from storepulse.functions.numbers import floor_div
from storepulse.functions.times import HOUR
from storepulse.operators.calendar import Periods, collect_distinct_dates
from storepulse.operators.keyed import first_row_per_key, null_safe_join_condition
from storepulse.session import cached
from storepulse.sources import files


@dataclass(frozen=True)
class TableScope:
    """A subset of a table, defined by date partitions and a row filter.

    Only the partitions in ``dates`` are listed and read; None means all. ``narrow`` then filters
    rows, and must keep or drop all rows of a key together.
    """

    dates: Container[str] | None = None
    narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows


FULL_SCOPE = TableScope()


@dataclass(frozen=True)
class _Table:
    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    date_column: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return files.exists(self.spark, self.path)

    def _dates(self, parent: str) -> set[str]:
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, parent)
        )
        return {day for column, _, day in name_parts if column == self.date_column}

    def _folders(self, parent: str, scope: TableScope) -> list[str]:
        if scope.dates is None:
            return [parent] if files.exists(self.spark, parent) else []
        return [
            f"{parent}/{self.date_column}={day}"
            for day in sorted(self._dates(parent))
            if day in scope.dates
        ]

    def _scan(self, schema: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return (
            reader.option("basePath", self.path).parquet(*folders)
            if folders
            else reader.parquet().limit(0)
        )

    def _append(self, rows: DataFrame, *partition_cols: str) -> None:
        partition_cols = (
            (*partition_cols, self.date_column) if self.date_column else partition_cols
        )
        # A random attempt id stops Hadoop from committing files left over from an interrupted write.
        writer = (
            self._arranged(rows, partition_cols)
            .write.mode("append")
            .partitionBy(*partition_cols)
        )
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self.path)

    def _arranged(self, rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Rebalance rows so that a small partition gets one file and a large one is split across tasks."""
        return rows.hint("rebalance", *partition_cols)


@dataclass(frozen=True)
class HistoryTable(_Table):
    """A job's row history, partitioned by the hour of its timestamp column ``ms``. Replays can leave duplicates."""

    ms: str = "ts"

    ROWS_PER_TASK = 2_000_000
    HOURS_PER_TASK = 24

    def append(self, rows: DataFrame) -> None:
        """Append rows to their hourly partitions."""
        self._append(
            rows.select(*self.columns, floor_div(self.ms, HOUR).alias("epoch_hour")),
            "epoch_hour",
        )

    def scan(self, periods: Periods) -> DataFrame:
        """Read the rows within ``periods``. Other hourly partitions are pruned without listing their files."""
        hours = [
            name.partition("=")[2]
            for name in files.list_names(self.spark, self.path)
            if "=" in name
        ]
        folders = [
            f"{self.path}/epoch_hour={hour}"
            for hour in hours
            if periods.overlap(int(hour) * HOUR, HOUR)
        ]
        return (
            self._scan(f"{self.schema}, epoch_hour BIGINT", folders)
            .filter(periods.holds(self.ms))
            .select(self.columns)
        )

    def _arranged(self, rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Range-partition by timestamp. A backlog spanning many hours gets several tasks even if it has few rows."""
        row_count, hour_count = rows.agg(
            count("*"), approx_count_distinct("epoch_hour")
        ).first()
        return rows.repartitionByRange(
            1 + row_count // self.ROWS_PER_TASK + hour_count // self.HOURS_PER_TASK,
            self.ms,
        )


@dataclass(frozen=True)
class Snapshots(_Table):
    """An aggregate table with few rows per date. Each update writes a new revision of the affected dates.

    A revision is an atomically published folder, so readers open one small folder per date and never
    see a partial write.
    """

    def read(
        self, scope: TableScope = FULL_SCOPE, before_revision: float = float("inf")
    ) -> DataFrame:
        """Read the latest revision of each date in the scope, considering only those below ``before_revision``."""
        folders = []
        for parent in self._folders(
            self.path,
            TableScope(self._dates(self.path)) if scope.dates is None else scope,
        ):
            revisions = [
                int(name.partition("=")[2])
                for name in files.list_names(self.spark, parent)
            ]
            if earlier_revisions := [
                revision for revision in revisions if revision < before_revision
            ]:
                folders.append(f"{parent}/revision={max(earlier_revisions)}")
        return scope.narrow(
            self._scan(f"{self.schema}, revision BIGINT", folders)
        ).select(self.columns)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._publish(rows, self._dates(self.path), time.time_ns() // 1_000_000)

    def update(
        self, changes_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``merge`` to the union of ``changes_df`` and the stored rows for its dates; write and return the result.

        All changes share one ``revision`` and are merged with the rows from before that revision,
        so updates are idempotent.
        """
        with cached(changes_df):
            dates, revision = changes_df.agg(
                collect_set(self.date_column), F.max("revision")
            ).first()
            if dates:
                combined_df = self.read(TableScope(dates), revision).unionByName(
                    changes_df, allowMissingColumns=True
                )
                self._publish(merge(combined_df), dates, revision)
        return self.read(TableScope(dates))

    def compact_into(self, path: str) -> None:
        """Write a compacted copy to ``path``, dropping earlier revisions."""
        replace(self, path=path).replace(self.read())

    def _publish(self, rows: DataFrame, dates: Collection[str], revision: int) -> None:
        writer = self._arranged(
            rows.select(self.columns), [self.date_column]
        ).write.partitionBy(self.date_column)
        with files.staging_in(self.spark, self.path) as staging_path:
            writer.parquet(staging_path)
            for day in sorted({*dates, *self._dates(staging_path)}):
                staged_partition, target_partition = (
                    f"{root}/{self.date_column}={day}"
                    for root in (staging_path, self.path)
                )
                if not files.exists(
                    self.spark, f"{target_partition}/revision={revision}"
                ):
                    files.make_folder(self.spark, staged_partition)
                    files.make_folder(self.spark, target_partition)
                    files.rename(
                        self.spark,
                        staged_partition,
                        f"{target_partition}/revision={revision}",
                    )


@dataclass(frozen=True)
class JournalTable(_Table):
    """A table that is deduplicated on read, keeping the first row per key when sorted by ``order``.

    The result does not depend on when or how often a row is written, so writes never have to
    read existing data and their cost depends only on the rows being appended.
    """

    order: Sequence[str] = ()
    descending: bool = False

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._append(rows.select(self.columns))

    def settle(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key, keeping the first row in the table's sort order if it has one."""
        if not self.order:
            return rows.dropDuplicates(list(self.key))
        return first_row_per_key(
            rows,
            self.key,
            [desc(name) if self.descending else name for name in self.order],
        )

    def read(self, scope: TableScope = FULL_SCOPE) -> DataFrame:
        """Read the rows in the scope, deduplicated by key."""
        return self.settle(
            scope.narrow(
                self._scan(self.schema, self._folders(self.path, scope))
            ).select(self.columns)
        )

    def compact_into(self, path: str) -> None:
        """Write a compacted copy to ``path``, dropping superseded rows."""
        replace(self, path=path).append(self.read())


@dataclass(frozen=True)
class KeyedTable(_Table):
    """A table that supports upserts and deletes by key.

    A write compares its rows, one per key, with the stored rows and appends only the difference,
    so it is idempotent. The first row for a key goes to the ``base`` layer; updates and deletes
    go to the ``patch`` layer with an increasing revision. Reads shuffle only the patches. A streaming job
    that already tracks changes in its state can ``put`` patches without reading the table.
    """

    def read(self, scope: TableScope = FULL_SCOPE) -> DataFrame:
        """Read the current rows in the scope."""
        return self._newest(scope).filter("NOT _removed").select(self.columns)

    def read_before(self, revision: int, scope: TableScope) -> DataFrame:
        """Read the rows in the scope as they were before any full or partial ``put`` of ``revision``."""
        return self.read(
            TableScope(
                scope.dates,
                lambda rows: scope.narrow(rows.filter(col("_revision") < revision)),
            )
        )

    def base_dates(self) -> set[str]:
        """Return the date partitions in the base layer, which ``put`` never writes to."""
        return self._dates(f"{self.path}/layer=base")

    def put(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Write ``rows`` as patches that supersede any lower ``revision``, and delete keys found only in ``removed``.

        Revisions are epoch milliseconds. The operation is idempotent.
        """
        patches_df = rows.select(
            *self.columns, "revision", lit(False).alias("_removed")
        )
        if removed is not None:
            common_cols = [name for name in self.columns if name in removed.columns]
            tombstones_df = removed.select(
                *common_cols, "revision", lit(True).alias("_removed")
            )
            patches_df = patches_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._append(
            patches_df.withColumnRenamed("revision", "_revision").withColumn(
                "layer", lit("patch")
            ),
            "layer",
        )

    def sync(self, rows: DataFrame, scope: TableScope = FULL_SCOPE) -> None:
        """Replace the scope's contents with ``rows``, which must all fall within it. Other rows are unchanged."""
        if self.exists():
            self._revise(self._beside_stored(rows, scope, "full"))
        else:
            self._create(rows)

    def upsert(
        self,
        rows: DataFrame,
        replaces: Callable[[Column, Column], Column] | None = None,
    ) -> None:
        """Insert new keys and update existing rows, optionally only where ``replaces(new, stored)`` is true."""
        if not self.exists():
            self._create(rows)
            return
        with cached(rows):
            joined_df = self._beside_stored(rows, self.keys_of(rows), "left")
            if replaces:
                joined_df = joined_df.filter(
                    isnull("live") | replaces(col("new"), col("live"))
                )
            self._revise(joined_df)

    def insert(self, rows: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        self.upsert(rows, replaces=lambda new, stored: lit(False))

    def compact_into(self, path: str) -> None:
        """Write a compacted copy to ``path``, with patches merged into the base layer."""
        replace(self, path=path).insert(self.read())

    def keys_of(self, rows: DataFrame) -> TableScope:
        """Return a scope limited to the keys in ``rows`` and their date partitions."""
        dates = (
            collect_distinct_dates(rows, self.date_column)
            if self.date_column and self.exists()
            else None
        )
        return TableScope(
            dates, lambda stored_df: self._by_keys(stored_df, rows, "left_semi")
        )

    def _by_keys(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        key = struct(*self.key)
        return rows.join(
            other_df.select(key.alias("other")),
            null_safe_join_condition(key, col("other"), self.key),
            how,
        )

    def _layers(self, scope: TableScope) -> tuple[DataFrame, DataFrame | None]:
        def scan_layer(folders: list[str]) -> DataFrame:
            layer_df = self._scan(
                f"{self.schema}, _revision BIGINT, _removed BOOLEAN, layer STRING",
                folders,
            )
            return scope.narrow(layer_df).select(*self.columns, "_revision", "_removed")

        base_folders, patch_folders = (
            self._folders(f"{self.path}/layer={layer}", scope)
            for layer in ("base", "patch")
        )
        return scan_layer(base_folders), (
            scan_layer(patch_folders) if patch_folders else None
        )

    def _newest(self, scope: TableScope) -> DataFrame:
        base_df, patches_df = self._layers(scope)
        if patches_df is None:
            return base_df
        latest_patches_df = first_row_per_key(
            patches_df, self.key, [desc("_revision"), "_removed"]
        )
        return self._by_keys(base_df, patches_df, "left_anti").union(latest_patches_df)

    def _beside_stored(self, rows: DataFrame, scope: TableScope, how: str) -> DataFrame:
        row_expr = f"struct({', '.join(self.columns)})"
        stored_df = self._newest(scope).selectExpr(
            f"{row_expr} AS stored", "_revision", "_removed"
        )
        joined_df = rows.selectExpr(f"{row_expr} AS new").join(
            stored_df,
            null_safe_join_condition(col("new"), col("stored"), self.key),
            how,
        )
        return joined_df.withColumn("live", expr("IF(_removed, NULL, stored)"))

    def _revise(self, joined_df: DataFrame) -> None:
        changes_df = joined_df.filter("new IS DISTINCT FROM live").withColumn(
            "row", coalesce("new", "stored")
        )
        revised_df = changes_df.selectExpr(
            "row.*",
            "coalesce(_revision + 1, 0) AS _revision",
            "new IS NULL AS _removed",
            "IF(stored IS NULL, 'base', 'patch') AS layer",
        )
        self._append(revised_df, "layer")

    def _create(self, rows: DataFrame) -> None:
        self._append(
            rows.selectExpr(
                *self.columns, "0L AS _revision", "false AS _removed", "'base' AS layer"
            ),
            "layer",
        )
