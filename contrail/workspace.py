"""Where a build keeps its stage tables, and how a stage is written and resumed.

Stage tables live under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session (a laptop or a test) without one
gets a local temporary folder; on a cluster the setting is required.  A stage counts as finished when Spark's committer has
written its ``_SUCCESS`` marker, so a run that stops half way through a write
recomputes that stage and nothing before it.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Bumped whenever a stage's definition changes, so old stage tables are not reused.
STAGE_FORMAT = "4"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="contrail-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Session setting naming a build generation; a new value starts every build afresh.
RUN_SETTING = "contrail.run"


def run_folder(spark: SparkSession, kind: str, *inputs: str) -> str:
    """A folder for one build, named from its kind, the input locations and the run name.

    The same inputs map to the same folder, which is what lets a stopped run pick
    up from its last finished stage.  Pass ``input_state`` among the inputs to start
    afresh whenever their files change.  Set ``contrail.run`` on the session to a
    new value (a date, a release) to build from scratch at any time.
    """
    run = spark.conf.get(RUN_SETTING, "") or ""
    key = hashlib.sha1("|".join((STAGE_FORMAT, kind, run) + inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/contrail/{kind}-{key}"


def input_state(spark: SparkSession, *paths: str) -> str:
    """A digest of the files under ``paths``: their locations, sizes and times of change.

    Spark lists the files and adds up one hash per file; no file is opened.
    """
    found = [p for p in paths if path_exists(spark, p)]
    if not found:
        return ""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(found)
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return "/".join(map(str, files.agg(F.count("*"), total).first()))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever file system it names."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller made itself in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def is_finished(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write was committed."""
    return path_exists(spark, f"{path}/_SUCCESS")
