"""Shared scratch space for materialised intermediates.

Intermediates are cut from their lineage with ``DataFrame.checkpoint()`` or
written as Parquet under the folder the cluster names in
``spark.checkpoint.dir`` - a shared store every executor can reach, so a lost
executor never loses them.  Only when that setting is absent *and* Spark runs
in local mode (tests, a laptop) is a fresh local folder set instead.
"""

from __future__ import annotations

import sys
import tempfile
import threading
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_CLAIMING = threading.Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only for local-mode sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bincatalog-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running catalogue jobs")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/bincatalog/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _store(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def qualified(spark: SparkSession, path: str) -> tuple[str, str]:
    """A path with its scheme, as Spark's readers write it, and the same as a percent-encoded URI."""
    files, place = _store(spark, path)
    full = files.makeQualified(place)
    return full.toString(), full.toUri().toString()


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists already, so that only one writer ever gets True.

    Stores such as HDFS create a file for one caller only. Threads of one process are kept apart by a lock.
    """
    files, place = _store(spark, path)
    with _CLAIMING:
        try:
            return files.createNewFile(place)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise


def _reservations(spark: SparkSession, folder: str) -> dict[int, int | None]:
    """The last number of each reservation, by its place in their order; None while it is being made."""
    files, place = _store(spark, folder)
    names = [status.getPath().getName().split("-") for status in files.listStatus(place)] if files.exists(place) else []
    return {int(name[0]): None for name in names} | {int(name[0]): int(name[1]) for name in names if len(name) > 1}


def reserve_numbers(spark: SparkSession, folder: str, count: int, after: int, patience: float = 10.0) -> int:
    """Reserve ``count`` numbers that no other caller gets, and return the one before the first of them.

    They follow ``after`` and all earlier reservations in ``folder``. Callers may be threads or applications.
    Each claims the next place in the order with one file and marks where its numbers end with another. A caller
    that stops in between is passed over after ``patience`` seconds. One that finds a later claim when it is
    done may have been passed over, so it starts again and leaves its numbers unused.
    """
    while True:
        newest, deadline = max(_reservations(spark, folder), default=0), time.monotonic() + patience
        while newest and _reservations(spark, folder)[newest] is None and time.monotonic() < deadline:
            time.sleep(0.02)
        if not claim(spark, f"{folder}/{newest + 1}"):
            continue
        start = max([after, *(end for end in _reservations(spark, folder).values() if end is not None)])
        claim(spark, f"{folder}/{newest + 1}-{start + count}")
        if newest + 2 not in _reservations(spark, folder):
            return start


def move_data_files(spark: SparkSession, source: str, target: str, mark: str = "") -> None:
    """Move the data files that Spark wrote to the folder ``source`` into the folder ``target``.

    Files of one job may be named alike in different folders; a ``mark`` in their new names tells them apart.
    """
    files, place = _store(spark, source)
    into = _store(spark, target)[1]
    files.mkdirs(into)
    for status in files.listStatus(place):
        name = status.getPath().getName()
        if name.startswith("part-") and not files.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(into, f"part-{mark}{name.removeprefix('part-')}")):
            raise OSError(f"could not move {name} to {target}")


def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` that Python tasks run to the workers by value.

    Python workers then need not import this package (useful when it is on
    the driver's path only); stdlib and third-party imports stay by reference.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
