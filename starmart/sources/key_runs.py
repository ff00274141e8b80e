"""Writing of rows that differ only in consecutive keys.

Each such run is handed over as one row with its first key and, in the column ``RUN``, its number of keys. The
tasks that write the files repeat whole columns, which takes about a quarter of the time of writing row by row.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema

# The writer is sent to the executors with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = "_run"
ROWS_AT_ONCE = 200_000
UNFINISHED = "_unfinished"  # Spark's readers skip folders with such a name


def expand_runs(runs: DataFrame, key: str) -> DataFrame:
    """One row for each key of each run."""
    return runs.withColumn(key, F.explode(F.sequence(key, F.col(key) + F.col(RUN) - 1))).drop(RUN)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:/") else path)


def can_write(path: str) -> bool:
    """Whether the tasks can write to ``path`` without Spark's own writer."""
    try:
        return bool(_store(path))
    except (pa.ArrowException, OSError, ImportError):
        return False


class File(WriterCommitMessage):
    """The file that one task wrote."""

    def __init__(self, name: str):
        self.name = name


class RunWriter(DataSourceArrowWriter):
    def __init__(self, path: str, key: str, schema: pa.Schema):
        self.path, self.key, self.schema = path, key, schema

    def _expanded(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
        """The rows of all runs in ``batch``, about ``ROWS_AT_ONCE`` at a time."""
        lengths = batch.column(RUN).to_numpy()
        ends = np.cumsum(lengths)
        cuts = np.flatnonzero(np.diff(ends // ROWS_AT_ONCE)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(lengths)]):
            n, part = lengths[start:end], batch.slice(start, end - start)
            first = part.column(self.key).to_numpy() - (np.cumsum(n) - n)
            rows = part.select([c for c in self.schema.names if c != self.key]).take(pa.array(np.repeat(np.arange(len(n)), n)))
            keys = pa.array(np.repeat(first, n) + np.arange(n.sum()))
            columns = [keys if c == self.key else rows.column(c) for c in self.schema.names]
            yield pa.Table.from_arrays(columns, schema=self.schema)

    def write(self, batches: Iterator[pa.RecordBatch]) -> File:
        store, folder = _store(self.path)
        name = f"part-{uuid.uuid4().hex}.parquet"
        store.create_dir(f"{folder}/{UNFINISHED}")
        # stored as differences, a run of keys takes almost no space
        with pq.ParquetWriter(f"{folder}/{UNFINISHED}/{name}", self.schema, filesystem=store,
                              use_dictionary=[c for c in self.schema.names if c != self.key],
                              column_encoding={self.key: "DELTA_BINARY_PACKED"}) as out:
            for batch in batches:
                for rows in self._expanded(batch):
                    out.write_table(rows)
        return File(name)

    def commit(self, messages: list[File]) -> None:
        store, folder = _store(self.path)
        for file in messages:
            store.move(f"{folder}/{UNFINISHED}/{file.name}", f"{folder}/{file.name}")


class KeyRuns(DataSource):
    """``df.write.format("key_runs").option("key", ...)``: Parquet files with a row for each key of each run."""

    @classmethod
    def name(cls) -> str:
        return "key_runs"

    def writer(self, schema, overwrite: bool) -> RunWriter:
        written = to_arrow_schema(schema)
        return RunWriter(self.options["path"], self.options["key"], written.remove(written.get_field_index(RUN)))


def write_runs(runs: DataFrame, key: str, path: str) -> None:
    """Write every row that ``runs`` stand for to the new folder ``path``."""
    runs.sparkSession.dataSource.register(KeyRuns)
    runs.write.format("key_runs").option("key", key).mode("append").save(path)
