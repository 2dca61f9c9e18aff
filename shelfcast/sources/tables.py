"""Locate and read the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import MissingInputError
from shelfcast.runtime import filesystem
from shelfcast.sources.csv_files import read_csv_table
from shelfcast.sources.schemas import TABLE_SCHEMAS, to_ddl, require_columns
from shelfcast.sources.snapshots import SnapshotTable


def find_table(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return a table's path, trying ``<table>.parquet``, ``<table>.csv``, then an ingested ``<table>``."""
    for path in (f"{data_dir}/{table}.parquet", f"{data_dir}/{table}.csv"):
        if filesystem.exists(spark, path):
            return path
    return SnapshotTable(spark, f"{data_dir}/{table}").current_folder()


def require_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Like :func:`find_table`, but raise ``MissingInputError`` if the table is not found."""
    path = find_table(spark, data_dir, table)
    if path is None:
        raise MissingInputError(
            f"{data_dir} holds no {table} table, as Parquet, CSV or ingested"
        )
    return path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a data directory and validate its required columns."""
    return read_path(spark, require_table_path(spark, data_dir, table), table)


def is_csv(path: str) -> bool:
    """Return whether a path has a CSV extension. All other paths are treated as Parquet."""
    return path.rstrip("/").endswith(".csv")


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an input table from a CSV or Parquet path and validate its required columns."""
    if is_csv(path):
        return read_csv_table(spark, path, table)
    filesystem.require_path(spark, path, f"the {table} table")
    df = spark.read.parquet(path)
    require_columns(df.columns, TABLE_SCHEMAS[table], path)
    return df


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an input table from the Parquet files that arrive in a landing directory."""
    filesystem.require_path(spark, landing_dir, f"the {table} inbox")
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
