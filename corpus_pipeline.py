"""From raw documents to packed training sequences, stage by stage.

A stage takes the session, what the stage before it kept and the folder of the
input tables.  All but the last return the columns of ``documents``.  Every row
is a document of its own, also where ``doc_id`` is null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.mixing import mix_documents
from pollwise.llm.near_duplicates import near_duplicate_groups
from pollwise.llm.packing import pack_documents
from pollwise.llm.quality import judge_documents
from pollwise.llm.repeated_text import remove_repeats
from pollwise.session import work_path
from pollwise.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` that no other row has, and ``given_id``.

    Ids that are unique stay.  Otherwise rows are numbered in the order of
    their ids, null first, and written so that the numbers stay the same.
    """
    docs = docs.select(*COLUMNS, F.col("doc_id").alias("given_id"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs
    path = work_path(docs.sparkSession, "own_ids", unique=True)
    (docs.orderBy("doc_id", F.xxhash64("text")).withColumn("doc_id", F.monotonically_increasing_id())
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def with_given_ids(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the ids that the rows came with."""
    return docs.withColumn("doc_id", F.col("given_id")).select(*COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, each row judged by itself."""
    docs = with_own_ids(docs)
    good = judge_documents(docs).where("kept").select("doc_id")
    return with_given_ids(docs.join(good, "doc_id", "left_semi"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one of smallest id.

    Documents with 80% of their shingles in common are near duplicates.  A null
    id is the smallest, and of rows that repeat an id and a text one stays.
    """
    docs = with_own_ids(docs)
    first = near_duplicate_groups(docs, percent=80).where("kept").select("doc_id")
    return with_given_ids(docs.join(first, "doc_id", "left_semi"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without long passages of earlier ones.

    A character that a cut leaves incomplete goes too, and so do documents of
    which nothing is left.  A null id is the earliest, and rows that repeat an
    id are compared like any others.
    """
    left = remove_repeats(with_own_ids(docs), characters=True)
    return with_given_ids(left.withColumn("text", F.col("kept").cast("string")).where("text != ''")
                          .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, each row by itself."""
    return with_given_ids(mix_documents(with_own_ids(docs)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 1,024 token ids.

    Every row is packed, with the id it came with.
    """
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``, each one's result
    written to the shared work folder and read again."""
    docs, path = spark.read.parquet(table_path(folder, "documents")), work_path(spark, "corpus", unique=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
