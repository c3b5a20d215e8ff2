"""Which micro-batches a ``foreachBatch`` sink has finished, and the tables it writes.

Tables are plain Parquet, with a folder for each micro-batch. A micro-batch writes its
folders and then a small progress file. Readers look at finished ids only; a micro-batch
that is run again overwrites its folders if it was not finished, and is skipped if it was.
Once all micro-batches of a segment are finished, their folders are copied into one for
each table, so readers open far fewer folders than there were micro-batches.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from hirelens.sources import store

SEGMENT = 32


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _progress(self, batch_id: int) -> str:
        return f"{self.root}/progress/{batch_id:012d}"

    def is_committed(self, batch_id: int) -> bool:
        return store.exists(self.spark, self._progress(batch_id))

    def commit(self, batch_id: int, info: dict) -> None:
        store.write_marker(self.spark, self._progress(batch_id), json.dumps(info, sort_keys=True))

    def _numbers(self, folder: str) -> list[int]:
        return [int(n) for n in store.list_files(self.spark, f"{self.root}/{folder}") if n.isdigit()]

    def last(self) -> tuple[int, dict]:
        """The last finished batch id and what was noted with it; (-1, {}) before the first."""
        done = self._numbers("progress")
        return (done[-1], json.loads(store.read_text(self.spark, self._progress(done[-1])))) if done else (-1, {})

    def part(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id:012d}"

    def _segment(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/segment={number:012d}"

    def write(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        """Write a micro-batch's part of a table and return it as written."""
        path = self.part(table, batch_id)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def merge_segment(self, batch_id: int, schemas: dict[str, str]) -> None:
        """After the last micro-batch of a segment, copy its parts of each table together."""
        number, place = divmod(batch_id, SEGMENT)
        if place != SEGMENT - 1 or store.exists(self.spark, f"{self.root}/segments/{number:012d}"):
            return
        ids = [i for i in self._numbers("progress") if i // SEGMENT == number]
        for table, schema in schemas.items():
            parts = self.spark.read.schema(schema).parquet(*[self.part(table, i) for i in ids])
            parts.write.mode("overwrite").parquet(self._segment(table, number))
        store.write_marker(self.spark, f"{self.root}/segments/{number:012d}", json.dumps(ids))

    def read(self, table: str, schema: str) -> DataFrame:
        """The table's rows from finished micro-batches."""
        merged = self._numbers("segments")
        single = [i for i in self._numbers("progress") if i // SEGMENT not in merged]
        paths = [self._segment(table, n) for n in merged] + [self.part(table, i) for i in single]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
