"""Session settings and the shared work area.

Jobs that write intermediate files, tables or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by every executor, so a lost executor never takes job state with it.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Session defaults: UTC for timestamp text written by exports, AQE to coalesce
# small shuffles and split skewed joins at run time. The jobs themselves give
# the same results in any session time zone.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeworks",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared area for one run of a job."""
    return f"{shared_dir(spark)}/lakeworks/{name}-{uuid.uuid4().hex[:12]}"


def run_namespace(spark: SparkSession, name: str) -> str:
    """Create a fresh catalog namespace stored under the shared area.

    Jobs that create tables use one so that each run starts from an empty
    catalog and its managed tables live on shared storage.
    """
    ns = f"lw_{name}_{uuid.uuid4().hex[:10]}"
    location = run_dir(spark, name)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{location}'")
    return ns


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder (survives executor loss)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lakeworks`` importable in the Python workers of this application.

    Operators that run Python on the executors call this first. The package is
    zipped once per application into the shared folder and distributed with
    ``addPyFile``.
    """
    import hashlib
    import io

    from pyarrow import fs

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("lakeworks", os.path.relpath(full, root)))
    data = buf.getvalue()
    target = f"{shared_dir(spark)}/lakeworks/pkg-{hashlib.sha256(data).hexdigest()[:16]}-{app}.zip"
    filesystem, inner = fs.FileSystem.from_uri(target if "://" in target or target.startswith("file:")
                                               else "file://" + os.path.abspath(target))
    filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write(data)
    sc.addPyFile(target)
    _SHIPPED.add(app)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt over at least as many partitions as the cluster has cores.

    Used before per-row Python work: an input file that is one row group
    reads as one task, which would leave every other core idle. Nothing runs before the result is used.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(partitions or max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))))
