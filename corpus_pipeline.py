"""From raw documents to training tokens, in stages that each write a table.

``run(spark, folder)`` applies all stages to the folder's documents.  Each stage takes
the session, the documents left so far and the folder of source tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, decontaminate, quality, queries, repeats, simhash
from tessera.session import shared_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.QualityModel(docs, queries.good_labels(spark, sf_dir)).score(docs).where("keep").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; those without an id all stay."""
    groups = simhash.near_duplicates(docs, width=3, max_bits=2)
    first = groups.where("doc_id = component").groupBy("doc_id").agg(F.count("*").alias("rows")).checkpoint()
    kept = docs.join(first.where("rows = 1"), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    again = first.where("rows > 1")
    if not again.isEmpty():
        kept = kept.unionByName(docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes, that occur more than once; documents without other words go."""
    cut = repeats.remove_repeats(docs, whole_characters=True, words=51)
    text = F.when(F.size("removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return (cut.where((F.size("removed") == 0) | F.col("kept").cast("string").rlike(r"[\p{L}\p{N}]")).withColumn("text", text)
            .withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    # Ids may be null or repeat, so documents are told apart by their text too.
    key = F.xxhash64("doc_id", "text")
    leaks = decontaminate.benchmark_overlaps(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("doc_id").alias("leak")).distinct(), key == F.col("leak"), "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts; `intact` says that the tokens decode to the text again."""
    coded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), queries.read_ranks(), decoded_col="decoded")
    return coded.select(
        "doc_id", "lang", "source", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("intact"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("repeats", cut_repeats),
    ("decontamination", drop_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the tokens of what is left."""
    folder = f"{shared_root(spark)}/tessera/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
