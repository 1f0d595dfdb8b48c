"""Tables that keep their name while jobs replace them or add to them.

The rows of a named table lie in folders that are written once and never changed. A small record
lists the folders that make up the table now, and each write ends with one new record. A reader
therefore sees the table before the write or after it, never half of it, and a result read earlier
stays readable. A run that is cut off leaves the table as it was.

Each table has one writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rainledger.sources.tables import listed

RECORDS = "versions"


def _writes(record: dict) -> list[int]:
    """How many writes each folder of a record stands for."""
    return record.get("writes", [1] * len(record["folders"]))


class NamedTable:
    """The table ``name`` in the folder ``store``."""

    def __init__(self, spark: SparkSession, store: str, name: str):
        self.spark = spark
        self.path = os.path.join(store, name)

    def _latest(self) -> int:
        return max((int(name) for name in listed(self.spark, os.path.join(self.path, RECORDS)) if name.isdigit()), default=0)

    def _record(self) -> dict | None:
        latest = self._latest()
        if not latest:
            return None
        return json.loads(self.spark.read.text(os.path.join(self.path, RECORDS, str(latest)), wholetext=True).first()[0])

    def exists(self) -> bool:
        return self._latest() > 0

    def parts(self) -> int:
        """Number of writes that make up the table now."""
        record = self._record()
        return len(record["folders"]) if record else 0

    def read(self) -> DataFrame:
        """The table as it is now; later writes do not change what this reads."""
        record = self._record()
        if record is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = T.StructType.fromJson(record["schema"])
        return self.spark.read.schema(schema).parquet(*(os.path.join(self.path, folder) for folder in record["folders"]))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table, and return it."""
        return self._write(rows, rows.schema)

    def append(self, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Add ``rows`` and return the whole table.

        Rows whose ``keys`` the table already has are left out (nulls equal each other), so that a
        repeated run adds nothing. Only the new rows are written. They need the table's columns.
        """
        record = self._record()
        if record is None:
            return self.replace(rows)
        schema = T.StructType.fromJson(record["schema"])
        if keys:
            old = self.read().select(*(F.col(key).alias(f"_{key}") for key in keys))
            rows = rows.join(old, reduce(lambda a, b: a & b, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys)), "left_anti")
        return self._write(rows.select(*(F.col(f.name).cast(f.dataType) for f in schema)), schema, record["folders"], _writes(record))

    def merge(self, most_parts: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Leave at most ``most_parts`` parts: the newest are read, combined and written as one.

        An older part is taken along only if the newer ones stand for as many writes as it does. So
        a table that grows for long does not rewrite all its rows again and again.
        """
        record = self._record()
        if record is None or len(record["folders"]) <= most_parts:
            return
        folders, writes = record["folders"], _writes(record)
        first = len(folders) - 1
        while first and (first >= most_parts or writes[first - 1] <= sum(writes[first:])):
            first -= 1
        schema = T.StructType.fromJson(record["schema"])
        newest = self.spark.read.schema(schema).parquet(*(os.path.join(self.path, folder) for folder in folders[first:]))
        self._write(combine(newest).select(*schema.names), schema, folders[:first], writes[:first], sum(writes[first:]))

    def _write(self, rows: DataFrame, schema: T.StructType, folders: Sequence[str] = (), writes: Sequence[int] = (),
               stands_for: int = 1) -> DataFrame:
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(os.path.join(self.path, folder))
        self._publish({"schema": schema.jsonValue(), "folders": [*folders, folder], "writes": [*writes, stands_for]})
        return self.read()

    def _publish(self, record: dict) -> None:
        """Write the next record under another name first, so that it appears whole or not at all."""
        files = self.spark._jvm.org.apache.hadoop.fs
        target = files.Path(os.path.join(self.path, RECORDS, str(self._latest() + 1)))
        draft = files.Path(os.path.join(self.path, RECORDS, f"_draft-{uuid.uuid4().hex}"))
        system = target.getFileSystem(self.spark._jsc.hadoopConfiguration())
        stream = system.create(draft)
        stream.write(bytearray(json.dumps(record).encode()))
        stream.close()
        if not system.rename(draft, target):
            raise FileExistsError(f"another run has written to {self.path} at the same time")
