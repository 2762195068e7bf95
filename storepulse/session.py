"""Spark session setup and materialization of intermediate results that survive executor loss."""

import ctypes
import gc
import io
import sys
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import Self, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from storepulse.sources import files

T = TypeVar("T")

# Split skewed join partitions even if that adds a shuffle downstream.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    **SKEW_SETTINGS,
    # Every micro-batch replans the same queries. Cache their generated code and skip debug-only
    # overhead: the Python call site of each expression and a formatted plan per stage.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_SHIPPED_TO: weakref.WeakSet = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def build_session(
    name: str = "storepulse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``overrides`` add to them or replace them."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that the whole cluster shares."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storepulse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/storepulse-{uuid.uuid4().hex}"
    file_system, path = files.get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def reclaim_memory(spark: SparkSession) -> None:
    """Release unused memory in the driver's Python process and JVM.

    Query plans and task metrics quickly become garbage, but the JVM tends to grow its heap instead of collecting
    them, and the C allocator retains memory freed by arrays and compilers. This takes a fraction of a second.
    """
    gc.collect()
    spark._jvm.System.gc()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
        _trim_jvm_native_heap(spark)


def _trim_jvm_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap``, if the JVM supports it."""
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Py4J can only access the method through its public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


class ScratchStore:
    """Stores intermediate results in the shared folder. As a context manager, deletes remaining results on exit.

    Materializing a DataFrame truncates its lineage in a way that survives executor loss. It also gives the
    optimizer accurate size statistics, so only results that are actually small get broadcast. With ``reclaim``,
    ``reclaim_memory`` runs after each step so that garbage does not accumulate over a long pipeline.
    """

    def __init__(self, reclaim: bool = False) -> None:
        self._reclaim = reclaim
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the stored copy."""
        spark = rows.sparkSession
        folder = create_scratch_folder(spark)
        rows.write.mode("append").parquet(folder)
        materialized_df = spark.read.schema(rows.schema).parquet(folder)
        self._folders[materialized_df] = folder
        if self._reclaim:
            reclaim_memory(spark)
        return materialized_df

    def keep_measured(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and evaluate the aggregates in ``metrics`` in the same pass."""
        observation = Observation()
        materialized_df = self.keep(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return materialized_df, observation.get

    def release(self, *dfs: DataFrame) -> None:
        """Delete results that are no longer needed. DataFrames not materialized by this store are ignored."""
        for df in dfs:
            if folder := self._folders.pop(df, None):
                file_system, path = files.get_fs_and_path(df.sparkSession, folder)
                file_system.delete(path, True)
                file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder for the lifetime of the application."""
    return ScratchStore().keep(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate the aggregates in ``metrics`` in the same pass."""
    return ScratchStore().keep_measured(rows, **metrics)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        if sc in _SHIPPED_TO or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        location = (
            f"{create_scratch_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        sc.addPyFile(files.write(spark, location, buffer.getvalue()))
        _SHIPPED_TO.add(sc)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results. All finish before an error is raised."""
    first_action, *other_actions = actions
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    previous = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
