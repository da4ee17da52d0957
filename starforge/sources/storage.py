"""Where tables live: input folders, output zones and scratch space.

Nothing here names a fixed folder. Inputs come from arguments; outputs go to a
root given by the caller, else to a new folder for each job under
``starforge.output.root`` or, failing that, ``spark.sql.warehouse.dir``. Intermediate results
that must be frozen (to cut lineage or pin a sampled range partitioning) go
under the session's checkpoint folder, which on a cluster is shared storage.
"""

from __future__ import annotations

import gc
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "starforge.output.root"

# Zones of the star build: staged inputs, cleaned tables, published star.
EXTRACT = "extract"
TRANSFORM = "transform"
LOAD = "load"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw input table stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def output_base(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/company_star"


def output_root(spark: SparkSession) -> str:
    """A new folder for one job's outputs, so no job overwrites what another one reads."""
    return f"{output_base(spark)}/{uuid.uuid4().hex}"


def zone_path(root: str, zone: str, table: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{table}"


def work_dir(spark: SparkSession) -> str:
    """Where frozen intermediates go: the session's checkpoint folder.

    When a session names none, a ``_scratch`` folder beside the outputs is
    used instead (the warehouse folder, shared storage on a cluster).
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{output_base(spark)}/_scratch"
    return path.rstrip("/")


# Scratch folders made by ``freeze`` in this process, by folder name.
_MADE: set[str] = set()
_MADE_LOCK = threading.Lock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this call."""
    return f"{work_dir(spark)}/starforge-{label}-{uuid.uuid4().hex}"


def freeze(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, cutting its lineage.

    Used where a plan holds a sampled or otherwise nondeterministic step whose
    result must not change between two evaluations.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with _MADE_LOCK:
        _MADE.add(path.rsplit("/", 1)[-1])
    df.write.parquet(path)
    return read_back(df, path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The rows of ``df`` as written to ``path``; its columns are known, so no file is opened to find them."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(df: DataFrame) -> None:
    """Delete the scratch folders behind a DataFrame returned by ``freeze``.

    Only folders that ``freeze`` made in this process are removed; call it
    once nothing reads ``df`` any more.
    """
    spark = df.sparkSession
    for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        leaf = folder.rsplit("/", 1)[-1]
        with _MADE_LOCK:
            mine = leaf in _MADE
            _MADE.discard(leaf)
        if mine:
            fs, hpath = file_system(spark, folder)
            fs.delete(hpath, True)


def drop_old_shuffles(spark: SparkSession) -> None:
    """Free the disk of finished steps before a large one begins.

    Spark deletes a shuffle's files once its driver has collected the plan
    that made them, which can take long while the driver has memory to spare.
    Plans that the first collection makes unreachable go with the second.
    """
    gc.collect()
    for _ in range(2):
        spark.sparkContext._jvm.java.lang.System.gc()
        time.sleep(0.5)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the table at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was committed whole (Spark wrote its success marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or marker) in one piece."""
    fs, hpath = file_system(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file written by ``write_text_file``; None when absent."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a UTF-8 text file that is not blank, unpacked if the file is compressed; None without one."""
    fs, hpath = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(hpath)
    stream = fs.open(hpath)
    try:
        unpacked = stream if codec is None else codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(unpacked, "UTF-8"))
        line = reader.readLine()
        while line is not None and not line.strip():
            line = reader.readLine()
        return line
    finally:
        stream.close()


def run_concurrently(tasks: Sequence[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent Spark actions (such as table writes) as concurrent jobs.

    Each callable submits its own job from its own thread, so small writes
    share the cluster instead of queueing one after another. Results come
    back in order; the first failure is raised once every task has ended.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]
