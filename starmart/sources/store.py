"""Where jobs write: published tables, run-scoped staging and scratch space.

Published tables are external Parquet tables in the session catalog. Each
write goes to a new versioned folder and the catalog entry is then pointed at
it, so a failed write leaves the previous version readable and a reader never
sees a half-written table. Staging lives in a database of its own until the load is done.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.key_runs import RUN, can_write, expand_runs, write_runs

# Calendar keys that tables hold in long runs of consecutive values. Stored as differences, a run takes almost no space;
# a dictionary of them grows too large, and each key is then stored at full width.
CONSECUTIVE_KEYS = ("date_id", "datedId")


def _now_tag() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "_" + uuid.uuid4().hex[:8]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starmart/{purpose}/{_now_tag()}"


class Store:
    """A catalog database plus a root folder for versioned table data."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "starmart"):
        self.spark = spark
        if root is None:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            if not warehouse:
                raise RuntimeError("spark.sql.warehouse.dir is not set; point it at a shared folder")
            root = f"{warehouse.rstrip('/')}/{database}_store"
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def write_version(self, df: DataFrame, table: str) -> str:
        """Write ``df`` to a new version folder of ``table`` and return the folder.

        Where ``df`` has a column ``RUN``, each row is written once for every calendar key that it stands for.
        """
        path = f"{self.root}/{table}/v_{_now_tag()}"
        if RUN in df.columns:
            key = next(c for c in df.columns if c in CONSECUTIVE_KEYS)
            if can_write(path):
                write_runs(df, key, path)
                return path
            df = expand_runs(df, key)
        options = {f"parquet.enable.dictionary#{c}": "false" for c in df.columns if c in CONSECUTIVE_KEYS}
        if options:
            options["parquet.writer.version"] = "PARQUET_2_0"
        df.write.mode("errorifexists").options(**options).parquet(path)
        return path

    def point(self, table: str, path: str) -> DataFrame:
        """Point the catalog entry of ``table`` at a written version folder."""
        full = self.name(table)
        fresh = self.spark.read.parquet(path).schema
        if self.exists(table) and self.table(table).schema == fresh:
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(f"{self.database}.{table}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
            self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
        return self.table(table)

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Replace ``table`` with the content of ``df``; earlier versions stay readable until then."""
        return self.point(table, self.write_version(df, table))

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Append ``df`` to ``table``, creating the table from ``df`` on first use."""
        if not self.exists(table):
            return self.publish(df, table)
        columns = self.table(table).columns
        df.select(*columns).write.mode("append").insertInto(self.name(table))
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return self.table(table)


class StagingArea:
    """The staging database of one load, with a journal of the steps that are done.

    ``load`` names the work: a load that stopped is taken up by the next one of the same name, which finds
    the tables already staged and the versions already written. Loads of one name must not run at the same time.

    ``finish()`` drops the tables that this run staged. Tables of an earlier, stopped run stay, as a run removes
    nothing that it didn't make; their journal is marked finished, so no later load uses them.
    """

    def __init__(self, store: Store, load: str):
        self.spark = store.spark
        self.made: list[str] = []
        stem = f"{store.database}_staging_{hashlib.sha256(load.encode()).hexdigest()[:12]}".lower()
        for n in itertools.count():
            self.database = f"{stem}_{n}"
            self.journal = f"`{self.database}`.`journal`"
            if not self.spark.catalog.databaseExists(self.database):
                self.steps: dict[str, str] = {}
                self.spark.sql(f"CREATE DATABASE `{self.database}` LOCATION '{store.root}/_staging/{_now_tag()}'")
                self.own = True
                break
            self.steps = self._read_journal()
            if "finished" not in self.steps:
                self.own = False
                break
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.journal} (step string) USING parquet")

    def _read_journal(self) -> dict[str, str]:
        if not self.spark.catalog.tableExists(f"{self.database}.journal"):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.journal}").collect()
        return {r["key"].removeprefix("step."): r["value"] for r in rows if r["key"].startswith("step.")}

    def note(self, step: str, value: str) -> None:
        """Enter a finished step in the journal."""
        self.spark.sql(f"ALTER TABLE {self.journal} SET TBLPROPERTIES ('step.{step}' = '{value}')")
        self.steps[step] = value

    def _table(self, name: str, make) -> DataFrame:
        """The table staged under ``name``; ``make(full_name)`` fills it unless the journal has it."""
        step = f"staged_{name}"
        if step not in self.steps:
            # a new name each time, so that a half-written table of a stopped run is never read
            full = f"`{self.database}`.`{name}_{uuid.uuid4().hex[:8]}`"
            self.made.append(full)
            make(full)
            self.note(step, full)
        return self.spark.table(self.steps[step])

    def load(self, df: DataFrame, table: str, ddl: str) -> DataFrame:
        """Create a typed staging table and append ``df`` to it."""
        def make(full: str) -> None:
            self.spark.sql(f"CREATE TABLE {full} ({ddl}) USING parquet")
            df.write.mode("append").insertInto(full)

        return self._table(table, make)

    def hold(self, df: DataFrame, table: str) -> DataFrame:
        """Write intermediate rows of the load; they are dropped with the staging tables."""
        return self._table(table, lambda full: df.write.format("parquet").saveAsTable(full))

    def written(self, table: str, write) -> str:
        """The folder of the new version of a published table; ``write()`` makes it unless the journal has it."""
        step = f"written_{table}"
        if step not in self.steps:
            self.note(step, write())
        return self.steps[step]

    def finish(self) -> None:
        """Drop what this run staged; the load is done."""
        self.note("finished", _now_tag())
        for full in self.made:
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        if self.own:
            self.spark.sql(f"DROP TABLE {self.journal}")
            self.spark.sql(f"DROP DATABASE `{self.database}`")
