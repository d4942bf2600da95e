"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession


def build_session(
    local_cores: int | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is given, otherwise on the master set by ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("buyodds")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # The JVM does not JIT-compile methods above this size, which a feature table projection easily exceeds.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # One sketch per token or column fits in memory; by default Spark uses sort-based aggregation beyond 128 keys.
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "1024")
    )
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=extra_conf or {}).getOrCreate()
