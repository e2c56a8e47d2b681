"""Session helpers: a local session for tests and the shared folder for written state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for.

    Adaptive execution stays on so that shuffles are coalesced and skewed joins split
    at run time; the web UI stays off.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def scale_settings(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions are chosen so each holds about ``partition_bytes`` (at least two
    waves of tasks per core), adaptive execution coalesces small partitions and splits
    skewed ones, broadcasts stay bounded, and streaming state goes to RocksDB so per-key
    state can exceed executor memory. Apply with ``spark.conf.set`` before running jobs
    (the state store setting before a streaming query first starts).
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, because a
    machine-local temporary folder is not visible to every executor. Where the
    setting is absent, a local session gets a folder under the system temporary
    directory and a session on a cluster raises ``ValueError``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        import tempfile

        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="skiff-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    else:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/skiff/{purpose}-{uuid.uuid4().hex}"


def local_dir(uri: str) -> str:
    """The local file-system path of a ``file:`` URI (or a plain path)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def is_local(uri: str) -> bool:
    """True for ``file:`` URIs and plain paths, false for other schemes (hdfs://, s3a://, ...)."""
    if uri.startswith("file:") or uri.startswith("/"):
        return True
    return "://" not in uri and ":" not in uri.split("/")[0]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``skiff`` package importable by Python workers.

    Python code that runs in tasks (grouped folds, decoders, copy workers) is pickled
    by reference to its module, so executors need the package. It is zipped once per
    application beside Spark's driver, which serves it to every executor.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="skiff-")), "skiff.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _dirs, files in os.walk(package):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
