"""SparkSession factories for the CLI and tests. The library itself uses the caller's session."""

from pyspark.sql import SparkSession


def get_cluster_session() -> SparkSession:
    """Get or create a session that uses the master and configuration from `spark-submit`."""
    return _session_builder().getOrCreate()


def get_local_session(cores: int, driver_memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session with minimal logging."""
    return (
        _session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        # Over TCP, delayed ACKs can add 40 ms to each short Python task.
        .config("spark.python.unix.domain.socket.enabled", "true")
        # Capturing the Python call site of every column expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


def _session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("tabgrove").config("spark.ui.enabled", "false")
