"""Preparation of a training corpus from the documents table, in five stages.

Each stage takes the documents that the one before kept. All but the last
return the columns of documents; the last adds the shard of each document.
Further columns pass through unchanged, whatever their names; only one called
shard gives way to the new one. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.llm.decontaminate import benchmark_overlaps
from tabkit.llm.near_duplicates import near_duplicate_classes
from tabkit.llm.quality import judge
from tabkit.llm.queries import SHARDS, mix_documents, table
from tabkit.llm.sharding import assign_shards
from tabkit.llm.text import saved
from tabkit.session import fresh_dir


def _content(*columns: str) -> Column:
    """Key of a row by what it holds, which null and repeated ids have too."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))


def _without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is not in the only column of ``dropped``.

    Rows are packed up meanwhile, so that their columns can't clash with the key.
    """
    packed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return packed.join(dropped.toDF("key"), "key", "left_anti").select("row.*")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    content = _content("text", "lang", "source")
    judged = judge(docs.select(content.alias("doc_id"), "text", "lang", "source"))
    return _without(docs, content, judged.where("not kept").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates.

    Rows with a null or repeated doc_id are compared like documents of their own.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    keyed = rows.withColumn("key", F.col("doc_id"))
    odd = saved(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
                .select(F.col("doc_id").alias("odd_id")))
    if not odd.isEmpty():
        is_odd = F.col("doc_id").eqNullSafe(F.col("odd_id"))
        once = rows.join(odd, is_odd, "left_semi").dropDuplicates(["doc_id", "text"])
        keyed = saved(keyed.join(odd, is_odd, "left_anti").unionByName(once.withColumn("key", _content("doc_id", "text"))))
    classes = near_duplicate_classes(keyed.select(F.col("key").alias("doc_id"), "text"))
    dropped = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("key"))
    return keyed.join(dropped, "key", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    content = _content("text")
    leaks = benchmark_overlaps(docs.select(content.alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return _without(docs, content, leaks.select("doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the target mix, each at most once."""
    rows = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row"))
    return mix_documents(rows, max_epochs=1).select("row.*")


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is written and read again."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
