"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a fleet job wants on any session: adaptive execution coalesces the
# small shuffles of summaries, splits skewed partitions and turns a join side
# into a broadcast only after measuring it at run time; concurrent output
# writers let a task write its few partitions (an archive, an outcome)
# without first sorting all its rows by partition.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended settings that the session does not set already."""
    for key, value in RECOMMENDED_CONF.items():
        if not spark.conf.isModifiable(key):
            continue
        current = spark.conf.get(key, None)
        if current is None or (key == "spark.sql.maxConcurrentOutputFileWriters"
                               and current == "0"):
            spark.conf.set(key, value)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let tasks look up many files each, where Spark starts one for every file.

    A stream looks up the files of each batch, and each task sends the driver some
    kilobytes. A value that the session has set itself stays.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key) == "10000":  # Spark's default
        spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes for itself.

    It is the cluster's ``spark.checkpoint.dir``, so every executor can reach
    it and it survives the loss of any one machine. Only a local session
    without that setting gets a fresh private folder, which then also becomes
    its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="fleetstats-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder name of its own under the work root, for one job run."""
    return f"{work_root(spark)}/fleetstats/{label}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain local path; other paths are returned as given."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    return uri


def arrow_uri(uri: str) -> str:
    """A Spark path as Arrow names it: its scheme for S3 is ``s3``."""
    scheme, mark, rest = uri.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else uri


def is_missing_path(exc: Exception) -> bool:
    """True when a read failed only because the path does not exist yet."""
    from pyspark.errors import AnalysisException

    if not isinstance(exc, AnalysisException):
        return False
    condition = getattr(exc, "getCondition", None) or exc.getErrorClass
    return condition() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    work_root(spark)


_SHIPPED: set[tuple[str, str]] = set()


def _write_bytes(uri: str, data: bytes) -> None:
    """Write a small file to local or shared storage."""
    import os

    if "://" not in uri or uri.startswith("file:"):
        path = local_path(uri)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
        return
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(arrow_uri(uri))
    filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write(data)


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by executors, once per application.

    Operators that run Python inside tasks (archive decoding, header
    reading) need the package on every executor. It is zipped on the driver
    into the shared work root and added with ``SparkContext.addPyFile``,
    which distributes it to every executor, including ones that join later.
    ``package_dir`` defaults to this library.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    pkg = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (sc.applicationId, pkg)
    if key in _SHIPPED:
        return
    name = os.path.basename(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, pkg)))
    target = f"{new_work_dir(spark, 'python')}/{name}.zip"
    _write_bytes(target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)
