"""Where jobs write their tables.

Jobs that persist results write under a shared folder that every executor can reach. On a cluster
that is the folder named by ``spark.checkpoint.dir`` (or the context's checkpoint directory); a job
never falls back to a machine-local folder there. Only a local-mode session without any setting
gets a fresh temporary folder, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scorelens-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors before running jobs that write"
    )


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def write_all(writes, max_parallel: int = 6) -> None:
    """Run independent table writes as concurrent Spark jobs.

    ``writes`` is a list of (DataFrame, path). Each write is its own job; submitting them together
    lets small tables share the cluster instead of queueing one after another. All writes finish
    (or the first error is raised) before this returns.
    """
    writes = list(writes)
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = [pool.submit(lambda d, p: d.write.mode("errorifexists").parquet(p), df, path) for df, path in writes]
        for f in futures:
            f.result()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
