"""The warehouse: Parquet tables published together through versioned manifests.

A Parquet overwrite is not atomic and four tables cannot be replaced in one step, so a load
never writes over what readers use. Each run writes its tables under ``runs/<run id>/``; when
all of them are written, one small manifest ``manifests/<version>.json`` naming every table's
folder is created. Readers follow the newest manifest, so they see either the old set of
tables or the new one, never a mix, and a run that stops half way leaves the published tables
untouched. A rerun writes a fresh run folder and publishes identical contents.

Tables are also registered in the session catalog (``<database>.<Table>``) so they can be read
by plain or database-qualified name. All names switch to a new version together (see ``register``).

A table may also be published where a load already wrote it, as a folder with more columns than the
table has. The manifest then names the folder and the table's columns.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

MANIFEST_DIR = "manifests"
SHOWN = "PublishedVersion"  # catalog name of the version that all other names show
RUNS_DIR = "runs"


class Warehouse:
    """A folder of published tables; ``root`` should be on storage every executor sees."""

    def __init__(self, spark: SparkSession, root: str, database: str = "dwh"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    # -- runs -------------------------------------------------------------------------------
    def new_run(self) -> str:
        return uuid.uuid4().hex

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/{RUNS_DIR}/{run_id}/{table}"

    def write(self, run_id: str, table: str, df: DataFrame) -> str:
        """Write ``df`` as ``table`` of run ``run_id`` (not yet visible to readers)."""
        path = self.run_path(run_id, table)
        df.write.mode("overwrite").parquet(path)
        return path

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    # -- manifests --------------------------------------------------------------------------
    def _versions(self) -> list[int]:
        folder = self._Path(f"{self.root}/{MANIFEST_DIR}")
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def manifest(self) -> dict[str, str]:
        """Table name -> folder of the currently published tables (empty when none)."""
        return self.payload().get("tables", {})

    def payload(self, version: int | None = None) -> dict:
        """The manifest document of a version, by default the newest (empty when there is none)."""
        versions = self._versions()
        version = version or (versions or [0])[-1]
        if version not in versions:
            return {}
        path = self._Path(f"{self.root}/{MANIFEST_DIR}/{version:012d}.json")
        stream = self._fs.open(path)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def publish(
        self,
        run_id: str,
        tables: list[str],
        extra: dict | None = None,
        folders: dict[str, tuple[str, list[str]]] | None = None,
    ) -> dict[str, str]:
        """Make the listed tables of ``run_id`` current together; other tables stay as they are.

        ``folders`` gives the folder and columns of tables that lie elsewhere than ``write`` puts
        them. ``extra`` replaces other top-level entries of the manifest (state kept by incremental
        loads) in the same atomic step.
        """
        previous = self.payload()
        current = dict(previous.get("tables", {}))
        columns = dict(previous.get("columns", {}))
        for t in tables:
            current[t] = self.run_path(run_id, t)
            columns[t] = None
        for t, (path, names) in (folders or {}).items():
            current[t], columns[t] = path, names
        for t in columns:
            columns[t] = columns[t] or self.spark.read.parquet(current[t]).columns
        document = {**previous, **(extra or {}), "run": run_id, "tables": current, "columns": columns}
        version = (self._versions() or [0])[-1] + 1
        body = json.dumps(document, sort_keys=True).encode("utf-8")
        staged = self._Path(f"{self.root}/{MANIFEST_DIR}/.{version:012d}.{run_id}.tmp")
        final = self._Path(f"{self.root}/{MANIFEST_DIR}/{version:012d}.json")
        out = self._fs.create(staged, True)
        try:
            out.write(bytearray(body))
        finally:
            out.close()
        if not self._fs.rename(staged, final):
            raise RuntimeError(f"another load published version {version} first")
        if current:
            self.register()
        return current

    # -- readers ----------------------------------------------------------------------------
    def path(self, table: str) -> str:
        tables = self.manifest()
        if table not in tables:
            raise KeyError(f"table {table} has not been published under {self.root}")
        return tables[table]

    def read(self, table: str) -> DataFrame:
        self.path(table)
        return self.snapshot([table])[table]

    def snapshot(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        """All published tables of one version, or those named: one manifest is read for all."""
        document = self.payload()
        tables, columns = document.get("tables", {}), document.get("columns", {})
        return {
            name: self.spark.read.parquet(tables[name]).select(*columns.get(name, "*"))
            for name in (tables if names is None else names)
        }

    def by_plain_name(self, table: str) -> DataFrame:
        """``table`` looked up without its database, as after ``USE <database>``."""
        catalog = self.spark.catalog
        before = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.table(table)
        finally:
            catalog.setCurrentDatabase(before)

    def register(self) -> None:
        """Point ``<database>.<Table>`` catalog entries at the newest version, all in one step.

        Each entry is first replaced by a view that still shows the old folder, and shows the new
        one as soon as ``PublishedVersion`` says so. Replacing that one view then switches all names
        at once. A query therefore finds all its tables in one version, and a stop on the way leaves
        the old version in place. The optimizer drops the branch that is not shown.
        """
        version, db = self._versions()[-1], self.database
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/catalog/{db}.db'"
        )
        shown = None
        if self.spark.catalog.tableExists(f"{db}.{SHOWN}"):
            shown = self.spark.table(f"{db}.{SHOWN}").first()[0]
        new, old = self.payload(version), self.payload(shown) if shown else {}

        def rows(document: dict, name: str) -> str:
            columns = ", ".join(f"`{c}`" for c in document["columns"][name])
            return f"SELECT {columns} FROM parquet.`{document['tables'][name]}`"

        for name, path in new["tables"].items():
            view = rows(new, name)
            before = old.get("tables", {}).get(name)
            if before not in (None, path) and old["columns"][name] == new["columns"][name]:
                showing = f"WHERE (SELECT Version FROM `{db}`.`{SHOWN}`)"
                view = f"{rows(old, name)} {showing} <> {version} UNION ALL {view} {showing} = {version}"
            self.spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {view}")
        self._show(version)

    def _show(self, version: int) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{SHOWN}` AS SELECT {version} AS Version")
