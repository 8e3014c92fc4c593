"""Register output tables in the session catalog so SQL users can query them by name."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from marketlake.sources.folders import Folder
from marketlake.sources.versioned import VersionedTable


def register_table(table: VersionedTable, database: str, name: str) -> None:
    """Expose the table's current version as `database.name`, including any new columns.

    The table's directories are registered as partitions of the external table `<name>_files`.
    `name` is a view over the current version's partitions, so readers switch versions atomically.
    """
    spark = table.spark
    external_table = qualified_name(database, f"{name}_files")
    view = qualified_name(database, name)
    register_files(table, external_table)
    columns = ", ".join(map(_quote_identifier, table.schema.names))
    current_partitions = (
        ", ".join(f"'{write_id}/{part}'" for write_id, part in table.partitions())
        or "NULL"
    )
    query = f"SELECT {columns} FROM {external_table} WHERE concat(write, '/', part) IN ({current_partitions})"
    create_or_alter_view(spark, view, query)


def create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a view, or alter it atomically so it stays available during the update."""
    action = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{action} VIEW {view} AS {query}")


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :location"
    spark.sql(statement, {"location": Folder(spark, location).full_path()})


def qualified_name(database: str, name: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def register_files(table: VersionedTable, external_table: str) -> None:
    """Register the table's directories as `(write, part)` partitions of `external_table`."""
    spark = table.spark
    data_path = Folder(spark, table.data_folder).full_path()
    create_statement = f"""
        CREATE TABLE IF NOT EXISTS {external_table} ({table.schema.toDDL()})
        USING {table.file_format} PARTITIONED BY (write string, part string) LOCATION :data"""
    spark.sql(create_statement, {"data": data_path})
    existing_columns = spark.table(external_table).columns
    if new_fields := [
        field for field in table.schema if field.name not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {external_table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )
    # Use named parameters: Spark binds positional ones incorrectly when this statement has many.
    clauses, locations = [], {}
    for index, ((write_id, part), folder) in enumerate(
        zip(table.partitions(), table.folders())
    ):
        clauses.append(
            f"PARTITION (write = '{write_id}', part = '{part}') LOCATION :folder{index}"
        )
        locations[f"folder{index}"] = data_path + folder.removeprefix(table.data_folder)
    if clauses:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(clauses)}",
            locations,
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
