"""Readers and writers for the input and result tables.

Every reader takes a folder (or a file path) as an argument.  Parquet is
the storage format throughout: it is columnar, so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollwise.sources import schemas


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_polls(spark: SparkSession, root: str) -> DataFrame:
    """All poll rows as stored (every version, repeat and invalid row)."""
    return _read_declared(spark, table_path(root, "polls"), schemas.POLLS)


def read_state_map(spark: SparkSession, root: str) -> DataFrame:
    return _read_declared(spark, table_path(root, "state_map"), schemas.STATE_MAP)


def read_vote_returns(spark: SparkSession, root: str) -> DataFrame:
    return _read_declared(spark, table_path(root, "vote_returns"), schemas.VOTE_RETURNS)


def read_wide_draws(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A wide sampled-draw table (one column per parameter).

    The parameter columns are discovered from the file footer; they are
    all doubles, so only the set of names is data-dependent.
    """
    return spark.read.parquet(table_path(root, name))


def read_state_fit_draws(spark: SparkSession, root: str) -> DataFrame:
    return read_wide_draws(spark, root, "state_fit_draws")


def read_forecast_draws(spark: SparkSession, root: str) -> DataFrame:
    return read_wide_draws(spark, root, "forecast_draws")


def rename_headers(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename raw-file header names to ours; names already ours stay.

    Renaming is case-sensitive: ``State`` and ``state`` are different
    columns in raw files.
    """
    return df.toDF(*[aliases.get(c, c) for c in df.columns])


def conform(df: DataFrame, schema: T.StructType, required: list[str]) -> DataFrame:
    """Cast ``df`` to ``schema`` by name; fail if a required column is absent.

    Optional columns that are missing are added as typed nulls, so every
    result has exactly the declared columns in the declared order.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header row, every field as the text it holds.

    Blanks and ``NA`` stay, quotes are doubled inside quoted fields.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    text = T.StructType([T.StructField(c, T.StringType()) for c in reader.csv(path).columns])
    return reader.schema(text).option("enforceSchema", False).csv(path)


def _typed_csv(spark: SparkSession, path: str, aliases: dict[str, str], schema: T.StructType,
               required: list[str], text_can_be_na: bool) -> DataFrame:
    """Typed rows of a CSV file with raw-file headers; empty fields are null, and
    ``NA`` is null except in text columns where it can be a value."""
    raw = rename_headers(_read_text_csv(spark, path), aliases)
    text = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)} if text_can_be_na else set()
    cleaned = raw.select(*[F.col(f"`{c}`") if c in text else F.nullif(F.col(f"`{c}`"), F.lit("NA")).alias(c)
                           for c in raw.columns])
    return conform(cleaned, schema, required)


def read_poll_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw poll CSV files as typed rows; empty fields and ``NA`` are null."""
    return _typed_csv(spark, path, schemas.POLL_HEADER_ALIASES, schemas.POLLS, schemas.POLLS_REQUIRED, False)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """An election-results CSV file as typed rows; a unit's code may be ``NA``."""
    return _typed_csv(spark, path, schemas.VOTE_RETURNS_HEADER_ALIASES, schemas.VOTE_RETURNS,
                      schemas.VOTE_RETURNS_COLUMNS, True)


def read_regions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A regions CSV file as typed rows; a unit's code may be ``NA``."""
    return _typed_csv(spark, path, schemas.STATE_MAP_HEADER_ALIASES, schemas.STATE_MAP,
                      schemas.STATE_MAP_COLUMNS, True)


def load_results_and_regions(spark: SparkSession, results: str, regions: str, out: str) -> DataFrame:
    """Read both CSV files, write them under ``out`` as the typed tables
    ``vote_returns`` and ``state_map``, and return the results with their regions."""
    returns = write_and_reload(spark, read_results_csv(spark, results), table_path(out, "vote_returns"))
    units = write_and_reload(spark, read_regions_csv(spark, regions), table_path(out, "state_map"))
    return returns.join(units, "state", "left").select(
        "year", "state", "state_name", "region", "division", "dem_votes", "rep_votes", "total_votes")


def load_polls(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Typed poll rows from raw files: every row kept, nothing filtered.

    Parquet files are read with the declared type of each column they name.
    """
    if fmt == "csv":
        return read_poll_csv(spark, source)
    declared = {f.name: f.dataType for f in schemas.POLLS.fields}
    names = {c: schemas.POLL_HEADER_ALIASES.get(c, c) for c in spark.read.parquet(source).columns}
    schema = T.StructType([T.StructField(c, declared[name]) for c, name in names.items() if name in declared])
    return conform(rename_headers(_read_declared(spark, source, schema), schemas.POLL_HEADER_ALIASES),
                   schemas.POLLS, schemas.POLLS_REQUIRED)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save a result table, replacing whatever was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


VALIDATED = T.StructType(list(schemas.POLLS.fields) + [T.StructField("reason", T.StringType()),
                                                      T.StructField("status", T.StringType())])


def write_validated(classified: DataFrame, path: str) -> None:
    """Write classified polls once, split into ``status=clean`` and
    ``status=quarantine`` partitions.

    ``classified`` has the poll columns and ``reason`` (null when clean).
    One write serves both tables, so the poll-sized data is written once.
    """
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    write_table(classified.withColumn("status", status), path, partition_by=["status"])


def read_validated(spark: SparkSession, path: str, status: str) -> DataFrame:
    """One status of a table written by :func:`write_validated` (a
    partition-pruned scan): clean polls with the poll columns, or
    quarantined polls with ``poll_id``, ``loaded_at`` and ``reason``."""
    df = spark.read.schema(VALIDATED).parquet(path).where(F.col("status") == status)
    if status == "clean":
        return df.select(*schemas.POLL_COLUMNS)
    return df.select("poll_id", "loaded_at", "reason")


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage."""
    write_table(df, path, partition_by)
    out = read_table(spark, path)
    return out.select(*df.columns)
