"""Jobs over a folder of source tables that apply this subpackage's operators to whole tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (byte_bpe, chat, decontaminate, html_text, lexical_search, merkle, quality, repeats, secrets, simhash, token_count,
                         vector_search, warc)
from tessera.session import shared_root

#: What a document's leaf in the manifest vouches for.
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(folder: str | None = None) -> bytes:
    with open(tokenizer_path("byte_bpe_multi_50k.tiktoken", folder), "rb") as file:
        return file.read()


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = html_text.extract_main_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document and the text they decode to, as counts and digests."""
    coded = byte_bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), read_ranks(tokenizer_dir), decoded_col="decoded")
    return coded.select(
        "doc_id", F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere."""
    kept = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["to"] - run["from"])
    return kept.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), size.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles are linked by two or fewer differing bits."""
    groups = simhash.near_duplicates(_table(spark, root, "documents").select("doc_id", "text"), width=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on whole-number components."""
    vectors = (_table(spark, root, "embeddings").where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))")
               .select("vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector")))
    found = vector_search.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("candidate_id").alias("vec_id"), "score")


def good_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents: good ones are of quality and not toxic."""
    return _table(spark, root, "labels").select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("label"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether to keep it for training."""
    docs = _table(spark, root, "documents")
    scored = quality.QualityModel(docs, good_labels(spark, root)).score(docs)
    return scored.select("doc_id", "score", "keep", "text_score", "meta_score")


def leaked_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the place of each passage."""
    return decontaminate.benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to new web archives below the shared folder and report what the archives hold."""
    path = f"{shared_root(spark)}/tessera/archives/{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, root, "pages").select("page_id", "url", "html"), path)
    return warc.read_records(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Rebuild and format the conversations of an event log, and digest what can be read back from the result."""
    done = chat.read_back(chat.render(chat.final_messages(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    counted = token_count.count_tokens(docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 512).alias("over_limit"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return lexical_search.top_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), 50)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the sure kinds, and the places of all."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    sure = [kind.name for kind in secrets.SURE]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return found.select("doc_id", *map(count, sure), F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(sure))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def checked_documents(docs: DataFrame) -> DataFrame:
    """Build the manifest of documents and check the leaf that each row claims (``claimed``) against its root."""
    proven = merkle.prove(docs, MANIFEST_COLUMNS, keep=["claimed"])
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["left"], run["right"])), "")
    checked = proven.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": merkle.fold(F.col("claimed"), F.col("proof"))})
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
