"""Which stages of a run have finished, kept as a small append-only table.

A stage is marked only after its outputs are committed, so a run restarted
after a failure redoes exactly the stages that have no mark. Reading the
ledger never touches a path that might be missing: opening it appends a row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_SCHEMA = "stage string"


class RunLedger:
    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.path = f"{run_dir}/_stages"
        self._opened = False

    def _append(self, stage: str) -> None:
        self.spark.createDataFrame([(stage,)], _SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def _open(self) -> None:
        if not self._opened:
            self._append("opened")
            self._opened = True

    def done(self) -> set[str]:
        self._open()
        return {r[0] for r in self.spark.read.schema(_SCHEMA).parquet(self.path).collect()}

    def mark(self, stage: str) -> None:
        self._open()
        self._append(stage)
