"""Expose a warehouse as a Spark catalog database so that readers can query its tables by name.

Each table snapshot is registered as an external table containing exactly that snapshot's folders, and the table's
public name is a view over the latest snapshot. Spark resolves views on every query, so readers need no refresh. A view
is repointed only after its external table is complete, so readers never see stale or partially written files. The
names persist as long as the catalog does; with a metastore, they are also visible to other applications.
"""

import hashlib
import re
import threading
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.money import money_sum_sql
from tillbook.plans.views import FACT_TABLE, METRIC_VIEWS
from tillbook.schema import FACT_COLUMNS
from tillbook.sources.folders import Folder
from tillbook.sources.keyed import UPSERT_VERSION_COLUMN
from tillbook.sources.store import Tables, TableStore

_DATABASES_DIR = "_databases"
_SOURCE_PROPERTY = "tillbook.source"
_INTERNAL_TABLE_SUFFIXES = ("_messages", "_orders", "_customers", "_totals")
_publish_lock = threading.Lock()


def _quote_identifiers(*names: str) -> str:
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _metric_sql(name: str, database: str) -> str:
    """Render a metric view's SQL. Catalogs can only store SQL, so the views are also defined in ``catalog_views``."""
    template = (Path(__file__).parent / "catalog_views" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"money_sum\((\w+)\)", lambda match: money_sum_sql(match[1]), template
    ).format(database=database)


def _register_partitions(
    store: TableStore, tables: Tables, name: str, snapshot_table: str
) -> None:
    partition_by = tables.entries[name].partition_by
    schema_ddl = StructType(tables.schema(name).fields).toNullable().toDDL()
    partition_cols = (
        _quote_identifiers("_write", partition_by) if partition_by else "_write"
    )
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {snapshot_table} ({schema_ddl}, _write STRING) USING parquet "
        f"PARTITIONED BY ({partition_cols}) LOCATION {_sql_string_literal(f'{store.location}/{name}')}"
    )
    partition_specs = [
        f"PARTITION (_write = {_sql_string_literal(folder.split('/')[1])}{f', {partition_by} = {partition_value!r}' if partition_by else ''}) "
        f"LOCATION {_sql_string_literal(f'{store.location}/{folder}')}"
        for partition_value, folders in tables.folders(name).items()
        for folder in folders
    ]
    if partition_specs:
        store.spark.sql(
            f"ALTER TABLE {snapshot_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )


def _select_sql(tables: Tables, name: str, source: str) -> str:
    schema = tables.schema(name)
    output_cols = (
        FACT_COLUMNS
        if name == FACT_TABLE
        else [column for column in schema.names if column != UPSERT_VERSION_COLUMN]
    )
    if UPSERT_VERSION_COLUMN in schema.names:
        max_version_sql = f"max({UPSERT_VERSION_COLUMN}) OVER (PARTITION BY {_quote_identifiers(*schema[UPSERT_VERSION_COLUMN].metadata['keys'])})"
        source = f"(SELECT *, {UPSERT_VERSION_COLUMN} = {max_version_sql} AS _current FROM {source}) WHERE _current"
    return f"SELECT {_quote_identifiers(*output_cols)} FROM {source}"


def _publish_table(
    store: TableStore,
    tables: Tables,
    name: str,
    database: str,
    existing_names: set[str],
) -> None:
    spark, view = store.spark, f"{database}.{name}"
    snapshot_table = f"stored_{name}_{hashlib.sha256(repr(tables.entries[name]).encode()).hexdigest()[:16]}"
    previous_snapshot = (
        dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect()).get(_SOURCE_PROPERTY)
        if name in existing_names
        else None
    )
    if previous_snapshot == snapshot_table:
        return
    _register_partitions(store, tables, name, f"{database}.{snapshot_table}")
    view_sql = _select_sql(tables, name, f"{database}.{snapshot_table}")
    spark.sql(
        f"{'ALTER' if name in existing_names else 'CREATE OR REPLACE'} VIEW {view} AS {view_sql}"
    )
    spark.sql(
        f"ALTER VIEW {view} SET TBLPROPERTIES ('{_SOURCE_PROPERTY}' = '{snapshot_table}')"
    )
    # Keep the previous snapshot for queries that are just starting. Dropping an external table keeps its files.
    for candidate in existing_names - {snapshot_table, previous_snapshot}:
        if re.fullmatch(f"stored_{name}_[0-9a-f]{{16}}", candidate):
            spark.sql(f"DROP TABLE IF EXISTS {database}.{candidate}")


def _list_table_names(spark: SparkSession, database: str) -> set[str]:
    return {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not row.isTemporary
    }


def _publish_current_version(store: TableStore, database: str) -> None:
    """Publish the store's current version to the database, repeating if a newer version is committed meanwhile."""
    published_version = None
    with _publish_lock:
        while (tables := store.current()).version != published_version:
            existing_names = _list_table_names(store.spark, database)
            for name in tables.entries:
                if not name.endswith(_INTERNAL_TABLE_SUFFIXES):
                    _publish_table(store, tables, name, database, existing_names)
            for name in existing_names - tables.entries.keys():
                if any(
                    candidate[:-16] == f"stored_{name}_" for candidate in existing_names
                ):
                    store.spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")
            for name in METRIC_VIEWS:
                if FACT_TABLE in tables and name not in existing_names:
                    store.spark.sql(
                        f"CREATE VIEW IF NOT EXISTS {database}.{name} AS {_metric_sql(name, database)}"
                    )
            published_version = tables.version


def _database_location(store: TableStore, database: str) -> str:
    return f"{store.location}/{_DATABASES_DIR}/{database}"


def _is_shared_as(store: TableStore, database: str) -> bool:
    catalog = store.spark.catalog
    return catalog.databaseExists(database) and catalog.getDatabase(
        database
    ).locationUri == _database_location(store, database)


def create_database(store: TableStore, database: str) -> None:
    """Create the database if it does not exist. It is located inside the warehouse so every writer can discover it."""
    if not re.fullmatch("[a-z][a-z0-9_]*", database):
        raise ValueError(
            "A database name takes lower-case letters, digits and underscores."
        )
    store.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(_database_location(store, database))}"
    )
    if not _is_shared_as(store, database):
        raise ValueError(
            f"The database {database} exists already and does not belong to this warehouse."
        )
    _publish_current_version(store, database)


def sync_databases(store: TableStore) -> None:
    """Publish the current version to every database in this session's catalog that is backed by the warehouse."""
    for database in Folder(store.spark, store.location).names_in(_DATABASES_DIR):
        if _is_shared_as(store, database):
            _publish_current_version(store, database)
