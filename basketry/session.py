"""Session helpers: a local session for tests and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "basketry") -> SparkSession:
    """A ``local[cores]`` session configured the way the library expects.

    UTC session time, AQE on, the web UI off, and Arrow for Python batches.
    Clusters bring their own session; this is for tests, benchmarks and notebooks.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from the session.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used as is.
    Only a local-mode session with no folder configured gets a private temporary
    one, because a machine-local folder is meaningless to remote executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    folder = tempfile.mkdtemp(prefix="basketry-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    import uuid

    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_CONF = "spark.basketry.pyfile"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Functions run in ``mapInPandas`` and ``applyInPandas`` are unpickled on the
    executors, which need the package. A zip of it is added with ``addPyFile``;
    where the package is installed on the executors this changes nothing.
    """
    if spark.conf.get(_SHIPPED_CONF, None):
        return
    import zipfile
    from pathlib import Path

    root = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="basketry-py-", dir=os.environ.get("TMPDIR", "/tmp"))
    archive = os.path.join(folder, "basketry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in root.rglob("*.py"):
            zf.write(path, Path("basketry") / path.relative_to(root))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, archive)
