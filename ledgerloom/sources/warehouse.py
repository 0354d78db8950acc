"""A store of Parquet tables with atomic multi-table commits.

Parquet has no transactions, but a transfer must update the accounts and the ledger
atomically. Spark therefore writes every change to a new folder, and a single manifest then
lists the folders that make up each table. A failed job leaves only unreferenced folders.
Nothing is overwritten or deleted, and only one writer is supported at a time.

Jobs return a list of changes, which the caller commits together with any commit markers
that track its own progress.
"""

import copy
import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schema import Table
from ledgerloom.session import run_concurrently, resolve_output_dir
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.files import Folder

MANIFEST_DIR = "_manifests"
DATABASE_KEY = "catalog_database"
EXPOSED_TABLES_KEY = "exposed_tables"

# Session setting: a table with this many pending upserts is rewritten to keep reads cheap.
MAX_PENDING_UPSERTS_SETTING = "spark.ledgerloom.maxPendingUpserts"
MAX_PENDING_UPSERTS = 100

# Session setting: above this many folders, a table's smaller folders are compacted into one.
MAX_FOLDERS_SETTING = "spark.ledgerloom.maxFolders"
MAX_FOLDERS = 32
COMPACTED_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`.

    If set, `also` is a second table to overwrite from the same files, using a subset of their columns.
    """

    table: str
    rows: DataFrame
    also: Table | None = None


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table.

    If set, `also` is a second table to append the same files to, using a subset of their columns.
    """

    table: str
    rows: DataFrame
    also: Table | None = None


@dataclass(frozen=True)
class Upsert:
    """Upsert `rows`, replacing all stored rows with the same `keys`.

    Only `rows` are written. Rows matching the `removed` condition are tombstones that delete their key.
    Once a key has been upserted, it must be changed by further upserts and not by appends.
    """

    table: str
    rows: DataFrame
    keys: tuple[str, ...]
    removed: str = "false"


@dataclass(frozen=True)
class DataFiles:
    """Existing Parquet files to register as all or part of a table."""

    table: str
    path: str
    schema: str
    replaces: bool = True
    upsert_keys: tuple[str, ...] = ()


@dataclass(frozen=True)
class CommitMarker:
    """A small JSON value stored in the manifest, such as the last committed batch."""

    name: str
    value: Any


type Change = Replace | Append | Upsert | DataFiles | CommitMarker


class Warehouse:
    """A snapshot of the tables under `root` at a given version, by default the latest.

    If `root` is omitted, a new warehouse is created in the session's shared folder.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, resolve_output_dir(spark, root))
        self.root = self.folder.path
        self.version = self._latest_version() if version is None else version
        self._manifest = {"tables": {}, "marks": {}}
        if self.version:
            self._manifest = json.loads(
                self.folder.read_text(_manifest_name(self.version))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    @property
    def tag(self) -> str:
        """A short hash of the root path that keeps this warehouse's catalog names unique."""
        return hashlib.sha256(self.root.encode()).hexdigest()[:12]

    def mark(self, name: str, default: Any = None) -> Any:
        return self._manifest["marks"].get(name, default)

    def changed_in(self, table: str) -> int:
        """Return the version in which the table was last modified."""
        return self._manifest["tables"][table]["version"]

    def bank(self) -> Bank:
        """Return a snapshot of the current tables that is unaffected by later commits."""
        return Bank(self.spark, copy.copy(self).read)

    def read(
        self, table: str, narrow: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read a table, merging in any pending upserts.

        `narrow` filters rows before the merge, so that a lookup avoids the cost of merging
        every upsert. If it keeps a row, it must also keep all later versions of that row.
        """
        table_meta = self._manifest["tables"][table]
        base_df = narrow(self._scan(table_meta["schema"], table_meta["folders"]))
        if not table_meta["upserts"]:
            return base_df
        upserts_df = self._scan(
            f"{table_meta['schema']}, _version int, _removed boolean",
            table_meta["upserts"],
        )
        return _merge_upserts(base_df, narrow(upserts_df), table_meta["keys"])

    def files_of(self, table: str) -> list[DataFiles]:
        """Return the changes that register this table in another warehouse without copying its data."""
        table_meta = self._manifest["tables"][table]
        parts = [(path, ()) for path in table_meta["folders"]] + [
            (path, tuple(table_meta["keys"])) for path in table_meta["upserts"]
        ]
        return [
            DataFiles(table, path, table_meta["schema"], index == 0, keys)
            for index, (path, keys) in enumerate(parts)
        ]

    def new_folder(self, table: str) -> str:
        """Return an unused path for data that the next commit can register as `DataFiles`."""
        return f"{self.root}/{table}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, changes: Sequence[Change]) -> None:
        """Write and atomically publish the changes. Raises `FileExistsError` if another writer committed first."""
        if not changes:
            return
        version = self.version + 1
        manifest = copy.deepcopy(self._manifest)
        for change in self.stage(changes):
            if isinstance(change, CommitMarker):
                manifest["marks"][change.name] = change.value
            else:
                _register_files(manifest["tables"], change, version)
        max_folders = int(self.spark.conf.get(MAX_FOLDERS_SETTING, str(MAX_FOLDERS)))
        tables_to_compact = [
            (table, meta)
            for table, meta in manifest["tables"].items()
            if len(meta["folders"]) > max_folders
        ]
        run_concurrently(self.spark, lambda item: self._fold(*item), tables_to_compact)
        self.folder.create_text(_manifest_name(version), json.dumps(manifest, indent=1))
        self.version, self._manifest = version, manifest
        self._repoint_views(
            [table for table in self.tables if self.changed_in(table) == version]
        )

    def register(self, database: str) -> None:
        """Register every table as a view in a catalog database, creating the database if needed.

        With a shared metastore, other sessions and dashboards can then query the views.
        Every later commit, from any session, refreshes them.
        """
        self.commit([CommitMarker(DATABASE_KEY, database)])
        self.restore_views()

    def restore_views(self) -> None:
        """Recreate the views in a catalog that did not persist them, such as one without a metastore."""
        self._repoint_views(self.tables)

    def expose(self, *tables: str) -> dict[str, str]:
        """Register `tables` as views in the catalog's default database and return the view names.

        The names are unique to this warehouse, and every later commit refreshes the views.
        """
        views = {table: f"default.bank_{table}_{self.tag}" for table in tables}
        exposed = self.mark(EXPOSED_TABLES_KEY, {})
        if views.keys() - exposed.keys():
            self.commit([CommitMarker(EXPOSED_TABLES_KEY, exposed | views)])
        run_concurrently(
            self.spark, lambda table: self._create_view(views[table], table), tables
        )
        return views

    def stage(self, changes: Sequence[Change]) -> list[DataFiles | CommitMarker]:
        """Write the data for all changes concurrently. It is not visible until the result is committed."""
        return [
            change
            for staged in run_concurrently(self.spark, self._stage, changes)
            for change in staged
        ]

    def _stage(self, change: Change) -> list[DataFiles | CommitMarker]:
        if isinstance(change, DataFiles | CommitMarker):
            return [change]
        if isinstance(change, Upsert):
            return [self._stage_upsert(change)]
        path = self._write(change.table, change.rows)
        is_replace = isinstance(change, Replace)
        staged = [
            DataFiles(change.table, path, get_schema_ddl(change.rows), is_replace)
        ]
        if change.also:
            staged.append(
                DataFiles(change.also.name, path, change.also.ddl, is_replace)
            )
        return staged

    def _stage_upsert(self, upsert: Upsert) -> DataFiles:
        table = upsert.table
        schema = get_schema_ddl(upsert.rows)
        if table not in self:
            return DataFiles(
                table,
                self._write(table, upsert.rows.where(f"NOT ({upsert.removed})")),
                schema,
            )
        num_pending = len(self._manifest["tables"][table]["upserts"])
        versioned_df = upsert.rows.selectExpr(
            "*", f"{num_pending} AS _version", f"{upsert.removed} AS _removed"
        )
        if num_pending >= int(
            self.spark.conf.get(MAX_PENDING_UPSERTS_SETTING, str(MAX_PENDING_UPSERTS))
        ):
            return DataFiles(
                table,
                self._write(
                    table, _merge_upserts(self.read(table), versioned_df, upsert.keys)
                ),
                schema,
            )
        return DataFiles(
            table,
            self._write(table, versioned_df),
            schema,
            replaces=False,
            upsert_keys=upsert.keys,
        )

    def _write(self, table: str, df: DataFrame) -> str:
        path = self.new_folder(table)
        df.write.parquet(path)
        return path

    def _fold(self, table: str, table_meta: dict) -> None:
        """Compact the smaller half of a table's folders into one, so that large folders are rarely rewritten."""
        sizes = {
            path: Folder(self.spark, path).size() for path in table_meta["folders"]
        }
        small_folders = sorted(sizes, key=sizes.get)[: len(sizes) // 2 + 1]
        num_files = (
            sum(sizes[path] for path in small_folders) // COMPACTED_FILE_BYTES + 1
        )
        compacted_path = self._write(
            table, self._scan(table_meta["schema"], small_folders).coalesce(num_files)
        )
        table_meta["folders"] = [
            *(path for path in table_meta["folders"] if path not in small_folders),
            compacted_path,
        ]

    def _repoint_views(self, tables: list[str]) -> None:
        views = [
            (view, table)
            for table, view in self.mark(EXPOSED_TABLES_KEY, {}).items()
            if table in tables
        ]
        if database := self.mark(DATABASE_KEY):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_database'"
            )
            views += [(f"`{database}`.{table}", table) for table in tables]
        run_concurrently(self.spark, lambda item: self._create_view(*item), views)

    def _create_view(self, view: str, table: str) -> None:
        query = _select_sql(self._manifest["tables"][table], self.read(table).columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _scan(self, schema: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no directory listing is needed."""
        version, step = 0, 1
        while step:
            if self.folder.has(_manifest_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return version


def _manifest_name(version: int) -> str:
    return f"{MANIFEST_DIR}/{version:010d}.json"


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as the DDL string stored in manifests."""
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def _register_files(tables: dict[str, dict], files: DataFiles, version: int) -> None:
    if files.replaces or files.table not in tables:
        tables[files.table] = {
            "schema": files.schema,
            "folders": [],
            "upserts": [],
            "keys": [],
        }
    table_meta = tables[files.table]
    if files.schema != table_meta["schema"]:
        raise ValueError(
            f"{files.table} has columns ({table_meta['schema']}), not ({files.schema})."
        )
    table_meta["version"] = version
    if files.upsert_keys:
        table_meta["upserts"].append(files.path)
        table_meta["keys"] = list(files.upsert_keys)
    else:
        table_meta["folders"].append(files.path)


def _merge_upserts(
    base_df: DataFrame, upserts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge upserts into `base_df`, keeping the latest version of each upserted key and dropping deleted keys."""
    latest_df = (
        upserts_df.selectExpr(
            "*", f"max(_version) OVER (PARTITION BY {', '.join(keys)}) AS _latest"
        )
        .where("_version = _latest AND NOT _removed")
        .select(base_df.columns)
    )
    return latest_df.unionByName(base_df.join(upserts_df, list(keys), "left_anti"))


def _select_sql(table_meta: dict, columns: list[str]) -> str:
    """Build the SQL equivalent of `Warehouse.read` for use in a persistent view."""

    def scan_sql(folders: list[str], *extra_columns: str) -> str:
        return " UNION ALL ".join(
            f"SELECT {', '.join([*columns, *extra_columns])} FROM parquet.`{path}`"
            for path in folders
        )

    if not table_meta["upserts"]:
        return scan_sql(table_meta["folders"])
    keys = ", ".join(table_meta["keys"])
    select_list = ", ".join(columns)
    return f"""
        WITH upserts AS ({scan_sql(table_meta["upserts"], "_version", "_removed")})
        SELECT {select_list} FROM (SELECT *, max(_version) OVER (PARTITION BY {keys}) AS _latest FROM upserts)
        WHERE _version = _latest AND NOT _removed
        UNION ALL
        SELECT {select_list} FROM ({scan_sql(table_meta["folders"])}) ANTI JOIN upserts USING ({keys})
    """
