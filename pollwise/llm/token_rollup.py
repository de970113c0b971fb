"""Token totals by source, language and tokenizer version, kept by deltas.

Changes to documents arrive in numbered batches.  A batch is reduced to
signed sums per group before it is written, and counts once however often it
is delivered: renaming its finished folder to the batch's number commits it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.tokens import ID_BYTES, encoded_slices, tokenizer_file

KEYS = ["source", "lang", "tokenizer_version"]
SUMS = ["n_docs", "n_tokens"]
DELTAS_DDL = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"


def count_tokens(docs: DataFrame, version: str, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``n_tokens`` of
    every whole text; a null or empty text has none."""
    path = tokenizer or tokenizer_file()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(x) // ID_BYTES for _, part in encoded_slices(batch.column(3), path) for x in part]
            yield pa.record_batch([*batch.columns[:3], pa.array(counts, pa.int64())],
                                  names=["doc_id", "source", "lang", "n_tokens"])

    columns = [F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text"]
    return (docs.select(*columns).mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
            .select("doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"), "n_tokens"))


def signed_sums(changes: DataFrame) -> DataFrame:
    """Net documents and tokens per group of ``changes``.

    ``change`` is ``insert`` or ``delete`` with the document's ``n_tokens``, or
    ``revise`` with the new ``n_tokens`` and the ``old_tokens`` they replace.
    A null count is 0; null sources and languages form groups of their own.
    """
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    kind = F.col("change")
    docs = F.when(kind == "insert", 1).when(kind == "delete", -1).when(kind == "revise", 0)
    tokens = F.when(kind == "insert", new).when(kind == "delete", -new).when(kind == "revise", new - old)
    checked = F.when(docs.isNull(), F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce(kind, F.lit("null")))))
    return changes.groupBy(*KEYS).agg(F.sum(F.coalesce(checked.cast("long"), docs.cast("long"))).alias("n_docs"),
                                      F.sum(tokens).cast("long").alias("n_tokens"))


def apply_batch(changes: DataFrame, folder: str, batch: int) -> bool:
    """Add a batch of changes to the totals in ``folder``, once.

    False if the batch was committed before.  A job that dies before its
    commit leaves a folder under ``staged`` that no total includes.
    """
    spark = changes.sparkSession
    hadoop, gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    target = hadoop.Path(f"{folder}/deltas/batch={batch}")
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return False
    staged = f"{folder}/staged/{uuid.uuid4().hex}"
    signed_sums(changes).write.parquet(staged)
    files.mkdirs(target.getParent())
    # This rename is atomic and fails if another writer committed meanwhile.
    context = hadoop.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(hadoop.Path(staged), target, options)
    except Py4JJavaError:
        if files.exists(target):
            return False
        raise
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version.

    Groups whose documents were all deleted are left out.
    """
    deltas = spark.read.schema(DELTAS_DDL).parquet(f"{folder}/deltas")
    return deltas.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).where("n_docs != 0 or n_tokens != 0")
