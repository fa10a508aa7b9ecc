"""Helpers for Spark session setup, driver memory cleanup and running independent actions concurrently."""

import gc
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from contextvars import copy_context
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"

SETTINGS = {
    "spark.ui.enabled": "false",
    # Per-customer streaming state outgrows the heap, so it is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so wider stages run faster without whole-stage codegen.
    _METHOD_LIMIT: "8000",
    # Micro-batches and loops reuse more generated classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning is optional and does not affect results."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile."""
    return setting(spark, _METHOD_LIMIT, SETTINGS[_METHOD_LIMIT])


def release_planning_memory(spark: SparkSession) -> None:
    """Release driver JVM memory held by completed queries back to the operating system.

    Uncollected Python objects keep plans and broadcasts alive, the JVM grows the heap instead of running a full GC,
    and the native allocator retains memory freed by the JIT compilers. This accumulates over a long loop of queries.
    """
    jvm = spark._jvm
    gc.collect()
    jvm.System.gc()
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Py4J cannot access the MBeanServer implementation class, so call it reflectively through the interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    # Not every JVM supports this diagnostic command.
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in argument order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
