"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "starloom",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    Adaptive execution stays on so that Spark coalesces small shuffles and splits
    skewed join partitions at run time; the session time zone is UTC because
    arrival timestamps are UTC instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Remove checkpoint files once nothing in the session refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staged tables and checkpoints go there so that they survive the loss of any
    executor. The setting is read from the session; it is never invented here.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; starloom needs a shared folder")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the shared folder so that ``checkpoint()`` works."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers of this session.

    Jobs that run Python inside tasks (Arrow or pandas functions) call this. On a
    cluster where the package is installed on executors, or shipped with
    ``--py-files``, nothing is needed; otherwise a zip of the package is written to
    the shared folder (when it is a local or mounted path) and added with
    ``addPyFile``.
    """
    import os
    import zipfile

    import starloom

    sc = spark.sparkContext
    if getattr(sc, "_starloom_shipped", False):
        return
    folder = shared_dir(spark)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        sc._starloom_shipped = True
        return
    root = os.path.dirname(os.path.abspath(starloom.__file__))
    target_dir = os.path.join(local, "starloom", "pyfiles")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"starloom-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(target, "w") as z:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    sc._starloom_shipped = True
