"""Spark session setup and the shared folder for checkpoints and scratch files."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Static configuration that must be set before Spark starts.
_STARTUP_CONF = {
    # Recording a Python call site for each column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily job generates more classes than the default cache holds, and streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
# Defaults that apply only if the cluster hasn't already set them.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Keep streaming state on executor disks instead of the heap, and checkpoint only each micro-batch's changes.
_CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default configuration. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("quotesieve").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(_DEFAULT_CONF)
    # By default Spark starts one listing task per folder, which takes ten times as long as one per core.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        spark.sparkContext.defaultParallelism
    )
    if _is_local(spark):
        # Tables are small in local mode, so use one task per core for both shuffles and scans.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.files.openCostInBytes"] = "1m"
        # Creating a file has a fixed cost, so spread even small writes across all cores.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "8k"
    else:
        defaults |= _CLUSTER_CONF
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_stateful_streaming_session(spark: SparkSession) -> SparkSession:
    """Return the session or, if needed in local mode, a copy with shuffle partitions capped at the core count.

    Every micro-batch writes files for each state store partition, and Spark can't coalesce small ones.
    """
    key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    if not _is_local(spark) or int(spark.conf.get(key)) <= cores:
        return spark
    streaming_session = spark.newSession()
    for name, value in (spark.conf.getAll | {key: str(cores)}).items():
        if streaming_session.conf.isModifiable(name):
            streaming_session.conf.set(name, value)
    return streaming_session


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A temporary folder stands in only if the setting is absent and Spark runs on one machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="quotesieve-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder, without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it doesn't start a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
