"""SparkSession setup, shared scratch storage, and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Static settings that cannot be changed after Spark starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A warehouse build generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration can override.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has the statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Streaming state grows with the data, so it is kept on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    app_name: str = "cartlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession tuned for cartlake jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_defaults(spark, _DEFAULT_SETTINGS)
    use_rocksdb_state_store(spark)
    force_skew_join_optimization(spark)
    return spark


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streaming queries, unless configured otherwise.

    Spark's default store holds every key on the heap and cannot spill. Existing checkpoints keep their original provider.
    """
    _set_defaults(spark, _STATE_SETTINGS)


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless configured otherwise."""
    if spark.conf.get(_SKEW_SETTING, None) is None:
        spark.conf.set(_SKEW_SETTING, "true")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch path, registered for cleanup by the enclosing ``scratch_scope``, if any."""
    path = new_folder(spark, "scratch")
    if (scratch_paths := _scoped_folders.get()) is not None:
        scratch_paths.append(path)
    return path


def materialize(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet, by default in the shared directory, and read it back to avoid recomputation.

    The data survives executor loss. Unlike a checkpoint, it is columnar and has accurate size statistics, which
    enables column pruning downstream and lets Spark decide whether to broadcast it.
    """
    path = path or scratch_folder(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block, such as those written by ``materialize``."""
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            Folder(spark, path).remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
