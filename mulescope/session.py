"""SparkSession factories for submitted and local jobs."""

from pyspark.sql import SparkSession

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_job_session() -> SparkSession:
    """Return the session for a submitted job; ``spark-submit`` sets the master and resources.

    Streaming queries never evict account state, so the state store defaults to off-heap RocksDB.
    """
    spark = SparkSession.builder.appName("mulescope").getOrCreate()
    if spark.conf.get(_STATE_STORE_SETTING, None) is None:
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE_PROVIDER)
    return spark


def get_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Return a local session tuned for megabyte-scale inputs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("mulescope")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.files.openCostInBytes", "512k")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
