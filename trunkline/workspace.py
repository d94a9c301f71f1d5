"""Utilities for checkpointing, shared storage, broadcast hints and cluster parallelism."""

import atexit
import shutil
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.filesystem import HadoopDirectory

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's memory and filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives executor loss.

    In local mode, if none is configured, create a temporary directory that is removed when Python exits.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="trunkline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return temp_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared directory."""
    return output or f"{get_shared_dir(spark).rstrip('/')}/output-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    context = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage between loop iterations.

    A regular checkpoint inherits its plan's size estimate, and every join multiplies estimates. After
    a dozen iterations the estimate has millions of digits and query planning stalls. Reading from
    Parquet resets it to the actual file size. The files are removed when the application exits.
    """
    shared_dir = HadoopDirectory(rows.sparkSession, get_shared_dir(rows.sparkSession))
    subdir = f"pass-{uuid4().hex}"
    rows.write.parquet(f"{shared_dir.uri}/{subdir}")
    shared_dir.remove_on_exit(subdir)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        f"{shared_dir.uri}/{subdir}"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``MAX_BROADCAST_ROWS`` rows.

    The input must be narrow and cheap to read, since this triggers a count. Larger inputs use a
    shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently.

    With dynamic allocation, capacity scales with pending tasks, so the shuffle partition count is
    used if it is larger.
    """
    slots = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(slots, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return slots


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
