"""Small helpers for Python code that runs inside Spark tasks on Arrow batches."""

from __future__ import annotations

import re
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bincatalog.work import scratch_path, ship_by_value

ship_by_value(__name__)

#: Bytes of text that a task works on at a time (or one row, if that row is longer).
SLICE_BYTES = 1 << 20
#: Module names of what workers keep between tasks.
STATE = "_worker_state_"
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
UNSPACED_CHARACTER = re.compile(f"[{UNSPACED}]")

#: Bytes of rows that Spark sends to a Python worker at a time (or one row, if that row is longer).
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Make the session hand rows to Python workers in batches bounded by bytes, as texts may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, to be worked on in bounded batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written to shared scratch space and read again.

    Spark then knows their size when it plans a join: it broadcasts them below its threshold, so that
    the other side is not shuffled, and can split hot keys above it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A string column with 32-bit offsets and NULL read as empty."""
    return pc.fill_null(batch.column(name).cast(pa.string()), "")


def text_slices(batches: Iterator[pa.RecordBatch], name: str, keeps: str | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_BYTES bytes of column ``name``, or of one longer row.

    A task that reads texts this way drops what earlier tasks left in ``worker_state``, but for ``keeps``.
    """
    for other in [m for m in sys.modules if m.startswith(STATE) and m != STATE + str(keeps)]:
        del sys.modules[other]
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def string_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a NULL-free string array, end to end, and the n + 1 offsets of its values."""
    offsets = np.frombuffer(array.buffers()[1], np.int32, len(array) + 1, array.offset * 4).astype(np.int64)
    data = array.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def count_words(text: str) -> int:
    """Words between white space; in scripts without spaces, each character counts as one."""
    return len(text.split() if text.isascii() else UNSPACED_CHARACTER.sub(" x ", text).split())


def worker_state(name: str) -> dict:
    """A dict kept by this Python worker from one task to the next.

    Functions reach the workers by value, so their own module globals last for one task only.
    """
    return vars(sys.modules.setdefault(STATE + name, types.ModuleType(name)))
