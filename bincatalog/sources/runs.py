"""A table of runs with their state, so that a run that stopped can go on where it was.

Every change of state is a small Parquet file of its own, so many runs can write at once and readers see
whole changes only. The rows that a run is to append are stored, with their ids, before it appends any.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PLANNED, FINISHED, REJECTED = "planned", "finished", "rejected"
RUN_CHANGES = "run string, state string, batch string, after long, rows long, sentinels long, changed_at timestamp_ntz"


@dataclass(frozen=True)
class RunChange:
    """``batch`` is the folder with the run's rows, whose ids lie in the ``rows`` numbers following ``after``."""

    run: str
    state: str
    batch: str | None = None
    after: int = 0
    rows: int = 0
    sentinels: int = 0


class RunLog:
    """The runs recorded below a folder. One writer starts a given run at a time; different runs may start together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def new_batch(self) -> str:
        """A fresh folder for the rows of a run."""
        return f"{self.path}/batches/{uuid.uuid4().hex}"

    def record(self, changes: Sequence[RunChange]) -> None:
        """Store changes of state, all or none."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(*astuple(c), now) for c in changes]
        self.spark.createDataFrame(rows, RUN_CHANGES).coalesce(1).write.parquet(f"{self.path}/changes/{uuid.uuid4().hex}")

    def changes(self) -> DataFrame:
        """Every change of state; none if no run was recorded yet."""
        try:
            return self.spark.read.schema(RUN_CHANGES).option("recursiveFileLookup", True).parquet(f"{self.path}/changes")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], RUN_CHANGES)
            raise

    def table(self) -> DataFrame:
        """One row per run with its latest state."""
        latest = F.max_by(F.struct(*[c.split()[0] for c in RUN_CHANGES.split(", ")[1:]]), F.struct(F.col("state") != PLANNED, "changed_at"))
        return self.changes().groupBy("run").agg(latest.alias("latest")).select("run", "latest.*")

    def last(self, runs: Sequence[str]) -> dict[str, RunChange]:
        """The latest change of each of these runs that has any."""
        found = self.table().where(F.col("run").isin(list(runs))).drop("changed_at").collect()
        return {r["run"]: RunChange(**r.asDict()) for r in found}
