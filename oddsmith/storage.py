"""Shared scratch storage and file system utilities.

All access goes through the Hadoop FileSystem API, so paths can point to local disks, HDFS or
object stores.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Writes a DataFrame to shared storage and reads it back, so it is computed only once.
MaterializeFn = Callable[[DataFrame], DataFrame]

# Holds the relative path of a thread's active scopes. Spark propagates a thread's local properties
# to the streams it starts and to the threads of ``run_concurrently``.
_SCOPES_PROPERTY = "oddsmith.scratch.scopes"

_ONE_PARTITION_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": str(2**32),
    "spark.sql.files.openCostInBytes": str(2**32),
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, which outlives the application.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because executors cannot read each other's disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="oddsmith-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch folder in shared storage."""
    return f"{get_shared_root(spark)}/oddsmith-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path for data that outlives the call.

    The data is owned by the caller's innermost ``ScratchScope``, or otherwise by the application.
    """
    scope_prefix = spark.sparkContext.getLocalProperty(_SCOPES_PROPERTY) or ""
    return f"{get_scratch_root(spark)}/{scope_prefix}{purpose}-{uuid.uuid4().hex}"


class ScratchScope:
    """Context manager that owns all scratch data written in its block and deletes it on exit.

    Many operators return a DataFrame backed by a scratch table. Without a scope, those tables
    remain for the lifetime of the application::

        with ScratchScope(spark) as scope:
            curves = metric_curves(spark, data_dir)
            curves.write.parquet("reports/curves")
            first_run = scope.export(curves.where("run_id = 1"))

    After the block exits, even on failure, ``curves`` is unreadable and only ``first_run`` remains.
    Scopes can be nested. A scope covers its own thread and the jobs and streams started from it, so
    other application threads are unaffected. Stop those streams before the block exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def __enter__(self) -> ScratchScope:
        sc = self._spark.sparkContext
        root = get_scratch_root(self._spark)
        self._outer = sc.getLocalProperty(_SCOPES_PROPERTY)
        scope_path = f"{self._outer or ''}scope-{uuid.uuid4().hex}"
        self._folder = f"{root}/{scope_path}"
        sc.setLocalProperty(_SCOPES_PROPERTY, f"{scope_path}/")
        return self

    def __exit__(self, *_) -> None:
        self._spark.sparkContext.setLocalProperty(_SCOPES_PROPERTY, self._outer)
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def export(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame so it outlives this scope; any enclosing scope then owns it."""
        return store(frame, f"{self._folder}-export-{uuid.uuid4().hex}")

    def stored_bytes(self) -> int:
        """Return the current size of this scope's data in bytes."""
        return (
            stored_bytes(self._spark, self._folder)
            if exists(self._spark, self._folder)
            else 0
        )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames as scratch tables, deleted on exit."""
    with scratch_folder(spark, purpose) as folder:
        yield lambda frame: store(frame, f"{folder}/{uuid.uuid4().hex}")


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_partitioned(
    frame: DataFrame, n_partitions: int, path: str
) -> DataFrame:
    """Write a DataFrame as evenly sized files and read it back with one partition per file.

    Spark would otherwise combine or split the files by size on disk, which is a poor proxy for
    the compute cost of a table that is scanned hundreds of times.
    """
    frame.repartition(n_partitions).write.option("maxRecordsPerFile", 0).parquet(path)
    # Split sizes are session-level settings, so override them in a copy of the caller's session.
    read_session = frame.sparkSession.newSession()
    inherited_conf = read_session.conf.getAll
    for key, value in (
        frame.sparkSession.conf.getAll | _ONE_PARTITION_PER_FILE
    ).items():
        if inherited_conf.get(key) != value:
            read_session.conf.set(key, value)
    return read_session.read.schema(frame.schema).parquet(path)


class StagedTable:
    """A table whose ``rows`` are evenly partitioned and kept in shared storage until released.

    This replaces caching for data that is scanned repeatedly: executor loss only requires a
    reread, and row order within each partition is stable. As a context manager, it yields the
    rows and releases them on exit.
    """

    def __init__(self, frame: DataFrame, n_partitions: int) -> None:
        self._spark = frame.sparkSession
        self._folder = new_scratch_path(self._spark, "staged")
        try:
            self.rows = materialize_partitioned(frame, n_partitions, self._folder)
        except BaseException:
            self.release()
            raise

    def release(self) -> None:
        """Delete the staged files. The rows cannot be read afterwards."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.release()


def materialize(frame: DataFrame, purpose: str = "table") -> DataFrame:
    """Materialize a DataFrame in scratch storage. Unlike a cache, it survives executor loss."""
    return store(frame, new_scratch_path(frame.sparkSession, purpose))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def try_claim_folder(spark: SparkSession, folder: str) -> bool:
    """Try to create a folder, and return whether the caller acquired exclusive ownership.

    Each caller writes a marker file and then checks for others, so at most one succeeds, even on a
    file system without atomic create-if-absent.
    """
    if exists(spark, folder):
        return False
    fs, marker = resolve_hadoop_path(spark, f"{folder}/_CLAIMED-{uuid.uuid4().hex}")
    fs.create(marker).close()
    return len(fs.listStatus(marker.getParent())) == 1


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob and contain a ``_SUCCESS`` marker, sorted by path."""
    fs, marker_glob = resolve_hadoop_path(spark, f"{pattern}/_SUCCESS")
    statuses = fs.globStatus(marker_glob) or []
    return sorted(status.getPath().getParent().toString() for status in statuses)


def new_version_path(parent: str, version: int) -> str:
    """Return a path for a version. It is unique per write attempt, so retries need no cleanup."""
    return f"{parent}/{version}-{uuid.uuid4().hex}"


def find_latest_version(
    spark: SparkSession, parent: str, table: str
) -> tuple[int, str] | None:
    """Return the number and folder of the latest version with a committed ``table``, if any."""
    folders = [
        path.rsplit("/", 1)[0]
        for path in list_committed_folders(spark, f"{parent}/*/{table}")
    ]
    versions = [
        (int(folder.rsplit("/", 1)[1].split("-")[0]), folder) for folder in folders
    ]
    return max(versions, default=None)


def list_committed_versions(spark: SparkSession, parent: str) -> dict[int, str]:
    """Map each version number to the folder of one committed write attempt."""
    folders = list_committed_folders(spark, f"{parent}/*")
    return {int(folder.rsplit("/", 1)[1].split("-")[0]): folder for folder in folders}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
