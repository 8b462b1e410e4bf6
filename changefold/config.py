"""Session settings and the shared work folder.

Jobs that keep state (streaming checkpoints, stored tables, lineage cuts) write
under one shared folder: the cluster's ``spark.checkpoint.dir``.  The library
only reads that setting; whoever builds the session decides where it points.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry: adaptive execution re-plans joins from
# measured shuffle sizes (checked broadcasts), splits skewed join partitions and
# coalesces small shuffle partitions; UTC keeps every rendered time stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def ship_code_with_tasks() -> None:
    """Sends this package's code to Python workers inside each task, for
    clusters where it is not installed on the executors (otherwise install it
    there, or pass it with ``--py-files``)."""
    import changefold
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(changefold)


def build_session(app_name: str = "changefold", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Session with the recommended settings; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a folder set with ``SparkContext.setCheckpointDir``.  A local
    session with neither gets a fresh temporary folder; any other session must
    configure one, since a machine-local folder would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changefold-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/changefold/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str, file_format: str = "parquet") -> str:
    """Location of capture or side table ``name`` inside input folder ``base``."""
    return f"{base.rstrip('/')}/{name}.{file_format}"
