"""Spark session setup, library tuning settings and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer tuning setting read from the session config. Settings never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Rows per segment when splitting a large group for a window or a salted join.
SEGMENT_ROWS = Setting("spark.platewatch.segmentRows", 8192)
# Lookup tables with more rows than this use a salted shuffle join instead of a broadcast join.
BROADCAST_ROWS = Setting("spark.platewatch.broadcastRows", 200_000)
# Number of points indexed per task in the neighbour search.
CELL_ROWS = Setting("spark.platewatch.cellRows", 65_536)
# Number of tree nodes sent to tasks per batch, at about 50 bytes each.
GROUP_NODES = Setting("spark.platewatch.groupNodes", 500_000)
# Maximum rows per file in an upsert target table. Changing a row rewrites its entire file.
FILE_ROWS = Setting("spark.platewatch.fileRows", 4_000_000)
# Maximum number of independent jobs, such as grid search fits, submitted concurrently.
CONCURRENT_JOBS = Setting("spark.platewatch.concurrentJobs", 8)
# Maximum training rows cached per core across concurrent fits, at about 400 bytes each.
CACHED_ROWS = Setting("spark.platewatch.cachedRows", 1_500_000)

_MAX_PARTITIONS = 200_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so Spark should split them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM's Unicode case mappings are sufficient, and ICU's take seconds to load per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column takes longer than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("platewatch")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the codegen method limit and case mapping defaults, unless already configured."""
    for key in (
        "spark.sql.codegen.hugeMethodLimit",
        "spark.sql.icu.caseMappings.enabled",
    ):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, SESSION_DEFAULTS[key])


def compute_num_partitions(
    spark: SparkSession,
    row_count: int,
    fewest_rows: int = 25_000,
    most_rows: int = 2_000_000,
) -> int:
    """Compute the number of partitions for a table with `row_count` rows.

    Uses `spark.sql.shuffle.partitions` unless that would give too few or too many rows per
    partition. Returns at least two, so a small sample gets the same query plan as the full table.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(row_count // most_rows, _MAX_PARTITIONS)
    return max(2, min(shuffle_partitions, row_count // fewest_rows), min_partitions)


def map_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently, so that short Spark jobs fully utilize the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS.get(spark)) as pool:
        # Each job gets its own copy of the caller's local properties because Spark mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results in submission order."""
    return map_concurrently(spark, lambda job: job(), jobs)
