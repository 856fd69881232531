"""A searchable collection of chunks kept current from a stream of documents.

Of equal pages of a source only the first counts, by document id and page, in whatever order
documents arrive.  Each batch adds the chunks of pages that are new or come before the copy held
so far.  Readers take the first page of each kind, so the chunks of a copy are gone as
soon as an earlier one is in.  A document delivered again adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.scalar import strip_unicode
from tessera.operators.documents import chunk_pages, embed_text, load_pages
from tessera.streaming.batches import new_attempt, newest_attempts, run_batches

_LOG = "doc_id long, source string, page int, page_key string, chunk_no int, text string, embedding array<float>, batch int, attempt string"


def _chunk_log(spark: SparkSession, store: str, name: str) -> DataFrame:
    try:
        return newest_attempts(spark.read.schema(_LOG).parquet(f"{store}/{name}/chunks"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":  # no batch has been written yet
            raise
        return spark.createDataFrame([], _LOG)


def _keyed_pages(docs: DataFrame, min_length: int) -> DataFrame:
    """Pages of at least ``min_length`` characters, with a key that equal pages of a source share."""
    pages = load_pages(docs).withColumn("_s", strip_unicode("text")).where(F.length("_s") >= min_length)
    source = F.coalesce(F.concat(F.length("source").cast("string"), F.lit(":"), F.col("source")), F.lit("-"))
    return pages.withColumn("page_key", F.sha2(F.concat(source, F.lit("\n"), F.col("_s")), 256)).drop("_s")


def maintain_collection(stream: DataFrame, store: str, name: str, encoder: Callable[[list[str]], np.ndarray] | None = None,
                        min_length: int = 20, size: int = 1000, overlap: int = 150, available_now: bool = True) -> StreamingQuery:
    """Add the chunks of streamed documents (doc_id, source, text) to collection ``name`` under ``store``.

    A batch compares its pages with the keys of pages held, never with their text."""
    spark = stream.sparkSession

    def ingest(batch: DataFrame, batch_id: int) -> None:
        first = (_keyed_pages(batch, min_length).groupBy("page_key")
                 .agg(F.min(F.struct("doc_id", "page", "source", "text")).alias("first")))
        # An earlier attempt at this batch doesn't count as held.
        held = (_chunk_log(spark, store, name).where((F.col("batch") < batch_id) & (F.col("chunk_no") == 1))
                .groupBy("page_key").agg(F.min(F.struct("doc_id", "page")).alias("held")))
        new = (first.join(held, "page_key", "left")
               .where(F.col("held").isNull() | (F.struct("first.doc_id", "first.page") < F.col("held"))).select("page_key", "first.*"))
        chunks = chunk_pages(new, size, overlap, keys=["doc_id", "source", "page", "page_key"])
        embed_text(chunks, "text", "embedding", encoder).write.parquet(new_attempt(f"{store}/{name}/chunks", batch_id))

    return run_batches(stream, ingest, f"{store}/{name}/checkpoint", available_now)


def read_maintained(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The collection as it stands: the chunks of the first page of each kind."""
    log = _chunk_log(spark, store, name)
    first = log.where("chunk_no = 1").groupBy("page_key").agg(F.min(F.struct("doc_id", "page")).alias("first")).select("page_key", "first.*")
    return log.join(first, ["page_key", "doc_id", "page"], "left_semi").select("doc_id", "source", "page", "chunk_no", "text", "embedding")
