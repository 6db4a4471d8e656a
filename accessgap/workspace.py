"""Where jobs write their stage outputs.

Stage outputs and lineage cuts go under the shared folder that the cluster
names in ``spark.checkpoint.dir``; a job never picks a machine-local folder
on its own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "accessgap"


def work_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return folder.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's shared work folder and return it.

    The SparkContext's checkpoint folder is taken from the session's
    ``spark.checkpoint.dir`` when it was set after the context started.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_dir(spark)}/{_SUBDIR}/checkpoints")
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable output folder for one job over one input folder.

    Re-running the job on the same inputs replaces the same outputs, which is
    what lets a stopped run be started again.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{_SUBDIR}/{job}/{tag}"


# ---------------------------------------------------------------------------
# Resuming staged jobs: a stage is skipped when its output folder is complete
# and was written from inputs that have not changed since.

MARKER = "_INPUTS"


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = _fs(spark, path)
    return fs.exists(jvm_path)


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under ``paths``: name, length and modification time."""
    digest = hashlib.sha1()
    for path in sorted(paths):
        fs, jvm_path = _fs(spark, path)
        if not fs.exists(jvm_path):
            digest.update(f"{path}|absent\n".encode("utf-8"))
            continue
        entries = []
        files = fs.listFiles(jvm_path, True)
        while files.hasNext():
            status = files.next()
            entries.append(
                f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}"
            )
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8") + b"\n")
    return digest.hexdigest()


def _read_marker(spark: SparkSession, folder: str) -> str | None:
    fs, marker = _fs(spark, f"{folder}/{MARKER}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        scanner = spark._jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\\A")
        return scanner.next() if scanner.hasNext() else ""
    finally:
        stream.close()


def stage_complete(spark: SparkSession, folder: str, signature: str) -> bool:
    """True when ``folder`` holds a finished write made from inputs with ``signature``."""
    fs, success = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(success) and _read_marker(spark, folder) == signature


def mark_stage(spark: SparkSession, folder: str, signature: str) -> None:
    """Record the input signature in a folder this run has just written."""
    fs, marker = _fs(spark, f"{folder}/{MARKER}")
    stream = fs.create(marker, False)
    try:
        stream.write(bytearray(signature.encode("utf-8")))
    finally:
        stream.close()


def run_stage(spark: SparkSession, folder: str, inputs: list[str], write, *, resume: bool = True) -> bool:
    """Run ``write`` unless ``folder`` is already complete for the current inputs.

    Returns True when the stage ran.  The write must replace ``folder`` whole
    (Spark's overwrite mode does), which also clears an older marker.
    """
    signature = input_signature(spark, inputs)
    if resume and stage_complete(spark, folder, signature):
        return False
    write()
    mark_stage(spark, folder, signature)
    return True
