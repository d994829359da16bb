"""Session helpers: the shared work folder and per-run output folders.

Jobs that persist intermediate results (graph iterations, sink read-backs, stream
checkpoints) write below the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage (HDFS, S3, ...) so that any executor can read
what another wrote, and so a lost executor does not lose the data.  Only in a
local session without the setting is a fresh local folder created in its place.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating a local one if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local["):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="kestrel-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/kestrel/{job}/{uuid.uuid4().hex}"


class StepTables:
    """Materialises the steps of an iterative job as Parquet tables in the shared folder.

    Writing each step and reading it back cuts the lineage, so plans stay the same
    size from one step to the next, and a lost executor never forces a recompute of
    earlier steps.  A step's folder is deleted once the step that replaced it is
    written; only folders made by this object are ever deleted.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)
        self._made: dict[int, str] = {}
        self._n = 0

    def write(self, df, partition_by: str | None = None):
        """Write ``df`` as the next step and return it read back.

        With ``partition_by`` (a boolean column) the step is split into
        ``<column>=true`` / ``<column>=false`` folders, so :meth:`has_rows` can tell
        whether any row had the flag set from a directory listing alone.
        """
        self._n += 1
        path = f"{self.root}/step-{self._n:05d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(out)] = path
        return out

    def replace(self, old, df, partition_by: str | None = None):
        """Write ``df`` as the successor of ``old`` and delete ``old``'s folder."""
        out = self.write(df, partition_by)
        self.drop(old)
        return out

    def write_if_any(self, df):
        """Write ``df`` as a step like :meth:`write`; None if it has no rows.

        That is seen from the folder itself, without another Spark job."""
        self._n += 1
        path = f"{self.root}/step-{self._n:05d}"
        df.withColumn("some", F.lit(1)).write.mode("errorifexists").partitionBy("some").parquet(path)
        if not self._fs(path)[0].exists(self._fs(f"{path}/some=1")[1]):
            return None
        out = self.spark.read.schema(df.schema).parquet(f"{path}/some=1")
        self._made[id(out)] = f"{path}/some=1"
        return out

    def together(self, steps: list):
        """The rows of several steps of one schema, in one scan."""
        return self.spark.read.schema(steps[0].schema).parquet(*[self._made[id(step)] for step in steps])

    def bytes_of(self, step) -> int:
        """Size of a step's files."""
        fs, path = self._fs(self._made[id(step)])
        return fs.getContentSummary(path).getLength()

    def has_rows(self, step, column: str) -> bool:
        """Whether the partitioned ``step`` holds any row with ``column`` true."""
        path = self._made[id(step)]
        return self._fs(path)[0].exists(self._fs(f"{path}/{column}=true")[1])

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def drop(self, old) -> None:
        path = self._made.pop(id(old), None)
        if path is not None:
            fs, hpath = self._fs(path)
            fs.delete(hpath, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Jobs that run Python on executors (Arrow-batched functions, the paged store
    source, streaming row writers) need it.  The package is zipped in memory once
    per Spark application, written into the shared folder through the Hadoop file
    system API, and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{run_folder(spark, 'package')}/kestrel.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
