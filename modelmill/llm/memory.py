"""Utilities for limiting driver and executor memory usage across a long sequence of jobs."""

import ctypes
import gc
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

_TRIM_HEAP_OPERATION = "systemTrimNativeHeap"


def release_python_memory() -> None:
    """Return this process's freed memory to the OS. Otherwise glibc retains everything below its highest allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def release_executor_memory(spark: SparkSession) -> None:
    """Trigger garbage collection on the executors by running one task per core.

    Only a GC frees the off-heap buffers and generated classes left by completed jobs, and shrinks the heap.
    """
    cores = spark.sparkContext.defaultParallelism
    spark.range(cores, numPartitions=cores).selectExpr(
        "reflect('java.lang.System', 'gc')"
    ).collect()


def release_driver_memory(spark: SparkSession) -> None:
    """Free the memory left by completed jobs in the driver's Python and JVM processes, and return it to the OS.

    Spark only cleans up a job's broadcasts and shuffles after its plans are garbage collected. Planning and compilation
    also leave freed native memory, which the JVM retains until it is explicitly trimmed. Not all JVMs support trimming.
    """
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()

    jvm = spark._jvm
    gateway = spark.sparkContext._gateway
    jvm.System.gc()
    mbean_name = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The MBean server's implementation class is not open to reflection, so look up its methods on the interface.
    methods = {
        method.getName(): method
        for method in jvm.javax.management.MBeanServer._java_lang_class.getMethods()
    }

    def invoke(method_name: str, *args: object) -> object:
        java_args = gateway.new_array(jvm.Object, len(args))
        for index, value in enumerate(args):
            java_args[index] = value
        return methods[method_name].invoke(mbean_server, java_args)

    if invoke("isRegistered", mbean_name) and any(
        op.getName() == _TRIM_HEAP_OPERATION
        for op in invoke("getMBeanInfo", mbean_name).getOperations()
    ):
        invoke("invoke", mbean_name, _TRIM_HEAP_OPERATION, None, None)
