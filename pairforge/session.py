"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Python's json module keeps the last value of a repeated key; Spark's variant
# parser does the same only with this setting on.
JSON_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Documents differ in length by four orders of magnitude, so a batch of
# Spark's default of 10,000 rows can outgrow a worker.
DOCUMENTS_AT_ONCE = 1000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# A worker holds a few copies of its batch: texts, prompts, outputs and what it sends back.
BYTES_AT_ONCE = "8m"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pairforge", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no UI.

    ``driver_memory`` matters in local mode, where the driver JVM also runs
    every task; it only takes effect when this call starts the JVM.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(JSON_DUPLICATE_KEYS_CONF, "true")
        .getOrCreate()
    )


def ensure_json_semantics(spark: SparkSession) -> None:
    """Make JSON parsing keep the last occurrence of a repeated key."""
    if spark.conf.get(JSON_DUPLICATE_KEYS_CONF, "false").lower() != "true":
        spark.conf.set(JSON_DUPLICATE_KEYS_CONF, "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that outlives executors, and a
    session without it is an error. A local session without one (a test, a
    laptop run) gets a fresh local folder. Either way ``DataFrame.checkpoint()``
    can then be used.
    """
    sc = spark.sparkContext
    sc_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or sc_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their outputs under it")
        root = tempfile.mkdtemp(prefix="pairforge-")
    if not sc_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/pairforge/{name}/{uuid.uuid4().hex}"


def bound_batches(spark: SparkSession) -> None:
    """Bound the texts that Python workers get at once, in number and in bytes.

    A lower number of rows stays, and so does a size in bytes that the session sets.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS, "10000")) <= DOCUMENTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, str(DOCUMENTS_AT_ONCE))
    if spark.conf.get(BATCH_BYTES, "64m") == "64m":  # Spark's default
        spark.conf.set(BATCH_BYTES, BYTES_AT_ONCE)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``pairforge`` importable by Python workers of a local session.

    Python stages (model calls, subword tokenizers) unpickle code that
    refers to this package. In a local session the package is zipped and
    handed to ``addPyFile`` once per application. On a cluster the package
    must already be importable on the executors: installed in their Python
    environment or passed with ``spark-submit --py-files``.
    """
    import os
    import zipfile

    import pairforge

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.abspath(pairforge.__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="pairforge-pkg-"), "pairforge.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("pairforge", os.path.relpath(full, root)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
