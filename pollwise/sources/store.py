"""The estimates store: one long table partitioned by parameter family.

Reports reload estimates from here instead of refitting.  Each family
lives in its own ``parameter=<name>`` partition folder, so reading one
family is a partition-pruned scan that never touches the others.  Saving
a family replaces its partition (dynamic partition overwrite) and never
appends; the parameters used are recorded beside the data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollwise.session import read_marker, write_marker

ESTIMATE_COLUMNS = ["parameter", "pollster", "year", "state", "mean", "variance"]

ESTIMATES = T.StructType([
    T.StructField("pollster", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("variance", T.DoubleType()),
    T.StructField("parameter", T.StringType()),
])

PARAMS_FILE = "_params.json"


def _conform(df: DataFrame, family: str) -> DataFrame:
    return df.select(F.col("pollster").cast("string"), F.col("year").cast("int"),
                     F.col("state").cast("string"), F.col("mean").cast("double"),
                     F.col("variance").cast("double"), F.lit(family).alias("parameter"))


def _record_params(spark: SparkSession, path: str, family: str, params: dict) -> None:
    marker = f"{path}/{PARAMS_FILE}"
    current = json.loads(read_marker(spark, marker) or "{}")
    current[family] = params
    write_marker(spark, marker, json.dumps(current, sort_keys=True))


def save_family(spark: SparkSession, df: DataFrame, path: str, family: str, params: dict) -> None:
    """Replace one family's partition of the store, leaving the others."""
    (_conform(df, family).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("parameter").parquet(path))
    _record_params(spark, path, family, params)


def save_estimates(spark: SparkSession, families: dict[str, DataFrame], path: str, params: dict) -> None:
    """Replace the whole store with the given families, in one write."""
    frames = [_conform(df, name) for name, df in families.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out.write.mode("overwrite").partitionBy("parameter").parquet(path)
    write_marker(spark, f"{path}/{PARAMS_FILE}",
                 json.dumps({name: params for name in families}, sort_keys=True))


def load_estimates(spark: SparkSession, path: str, family: str | None = None) -> DataFrame:
    """Read the store, or one family of it (a partition-pruned scan)."""
    df = spark.read.schema(ESTIMATES).parquet(path)
    if family is not None:
        df = df.where(F.col("parameter") == family)
    return df.select(*ESTIMATE_COLUMNS)


def saved_params(spark: SparkSession, path: str) -> dict:
    """The parameters recorded for each saved family ({} when none)."""
    return json.loads(read_marker(spark, f"{path}/{PARAMS_FILE}") or "{}")
