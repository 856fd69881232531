"""Web archives: pages written as WARC records and read back as a chunked record table.

A payload is a run of rows, each with the record's id and a chunk number.  In the
archive, the first chunk is the record and the others are its continuation segments,
so neither side holds more than a chunk of an oversized payload at a time beyond the
source row itself.  Digests are carried from chunk to chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shipping import share_code
from tessera.session import ensure_checkpoint_dir

BREAK = "\r\n"
BEGIN = f"WARC/1.1{BREAK}WARC-Type: "
HTTP_HEAD = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}{BREAK}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX, ID_END = "<urn:page:", ">"


def find_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", min_bytes: int = 1000) -> DataFrame:
    """Pages whose payload another page with a larger id has too: ``id`` and ``refers_to``, the largest such id.

    Payloads under `min_bytes` and null ones are never revisits.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    keys = (pages.select(F.col(id_col).alias("id"), F.col(payload_col).cast("binary").alias("payload"))
            .where(F.octet_length("payload") >= min_bytes)
            .select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size")))
    latest = (keys.groupBy("digest", "size").agg(F.max("id").alias("refers_to"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies").checkpoint())
    return keys.join(latest, ["digest", "size"]).where("id <> refers_to").select("id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_bytes: int = 1000, chunk_bytes: int = 1 << 20) -> None:
    """Write a record per page below the new folder `path`, as gzip-compressed WARC files.

    The payload is the column's UTF-8 text (null: empty).  Of equal payloads of
    at least `min_bytes`, only that of the largest id is stored; the others become revisit records.
    """
    revisits = find_revisits(pages, id_col, payload_col, min_bytes)
    rows = (pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                         F.coalesce(F.col(payload_col), F.lit("")).alias("text"))
            .join(revisits, "id", "left")
            .withColumn("digest", F.sha1(F.col("text").cast("binary")))
            .withColumn("text", F.when(F.col("refers_to").isNull(), F.col("text")).otherwise("")))
    # A payload that quotes the beginning of a record is cut inside the quotation, so readers can tell records apart by it.
    version, field = BEGIN.split(BREAK)
    parts = F.when(F.contains("text", F.lit(BEGIN)), F.split("text", f"(?<={version}{BREAK})(?={field})")).otherwise(F.array("text"))
    chunks = F.flatten(F.transform(parts, lambda part: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.octet_length(part) / chunk_bytes).cast("int") - 1)),
        lambda k: F.substring(part.cast("binary"), k * chunk_bytes + 1, F.lit(chunk_bytes)))))
    rows = rows.withColumn("chunks", chunks).select("*", F.size("chunks").alias("last"), F.posexplode("chunks").alias("number", "chunk"))

    def name(*more: str) -> F.Column:
        return F.concat(F.lit(ID_PREFIX), F.col("id").cast("string"), *more, F.lit(ID_END))

    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    first, revisit = F.col("number") == 0, F.col("refers_to").isNotNull()
    head = F.when(first & ~revisit, F.lit(HTTP_HEAD)).otherwise("")
    number = (F.col("number") + 1).cast("string")
    fields = {
        "WARC-Record-ID": F.when(first, name()).otherwise(name(F.lit(":"), number)),
        "WARC-Date": F.lit(now),
        "WARC-Target-URI": F.when(first, F.regexp_replace("url", r"\s", "%20")),
        "WARC-Payload-Digest": F.when(first, F.concat(F.lit("sha1:"), "digest")),
        "WARC-Profile": F.when(revisit, F.lit(SAME_PAYLOAD)),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit(ID_PREFIX), F.col("refers_to").cast("string"), F.lit(ID_END))),
        "WARC-Segment-Number": F.when(F.col("last") > 1, number),
        "WARC-Segment-Origin-ID": F.when(~first, name()),
        "WARC-Segment-Total-Length": F.when(~first & (F.col("number") == F.col("last") - 1),
                                            (F.octet_length("text") + len(HTTP_HEAD)).cast("string")),
        "Content-Type": F.when(first, F.lit("application/http;msgtype=response")),
        "Content-Length": (F.octet_length("chunk") + F.octet_length(head)).cast("string"),
    }
    kind = F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")
    lines = F.concat_ws(BREAK, F.concat(F.lit(BEGIN), kind), *(F.concat(F.lit(f"{key}: "), value) for key, value in fields.items()))
    record = F.concat(lines, F.lit(BREAK * 2), head, F.col("chunk").cast("string"))
    # Every record ends with two line breaks: the writer's separator.  Compressed files are read whole and in order.
    rows.select(record.alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunked record table of an archive folder, in file order.

    ``record_id``, ``chunk`` (from 1), ``record_type`` and ``refers_to`` (of the first chunk), ``data`` binary.
    """
    value = F.col("value")
    head = F.substring_index(value, BREAK * 2, 1)
    rows = (spark.read.option("lineSep", BEGIN).text(path).where("value <> ''")
            .select(head.alias("head"), value.cast("binary").alias("raw"))
            .withColumn("fields", F.str_to_map(F.concat(F.lit("WARC-Type: "), "head"), F.lit(BREAK), F.lit(": "))))
    field = lambda key: F.try_element_at("fields", F.lit(key))
    page = lambda key: F.substring_index(F.substring_index(F.substring_index(field(key), ID_PREFIX, -1), ID_END, 1), ":", 1)
    first = field("WARC-Type") != "continuation"
    skip = F.when(field("WARC-Type") == "response", len(HTTP_HEAD)).otherwise(0)
    return rows.select(
        page("WARC-Record-ID").alias("record_id"), F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk"),
        F.when(first, field("WARC-Type")).alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.substring("raw", F.octet_length("head") + 2 * len(BREAK) + 1 + skip, field("Content-Length").cast("int") - skip).alias("data"))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
    head, size, digest = None, 0, hashlib.sha1()

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*done), types)], names=names)

    for batch in batches:
        done = []
        first = [batch.column(name).to_pylist() for name in ("chunk", *names[:3])]
        for (chunk, *about), data in zip(zip(*first), batch.column("data")):
            if chunk == 1:
                if head:
                    done.append((*head, size, digest.hexdigest()))
                head, size, digest = about, 0, hashlib.sha1()
            digest.update(data.as_buffer())
            size += len(data.as_buffer())
        if done:
            yield rows(done)
    if head:
        yield rows([(*head, size, digest.hexdigest())])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A row per record of an archive folder, with size and SHA-1 of its full payload.

    The digest is carried over the chunks of a record, which lie one after the other
    in one file.  Revisits take both figures from the response they refer to.
    """
    share_code(spark)
    own = read_chunks(spark, path).mapInArrow(
        _fold, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string")
    stored = own.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"),
                                                          F.col("payload_digest").alias("full_digest"))
    full = own.where("record_type = 'revisit'").join(stored, "refers_to", "left").select(
        "record_id", "record_type", "refers_to", F.col("full_bytes").alias("payload_bytes"), F.col("full_digest").alias("payload_digest"))
    return own.where("record_type <> 'revisit'").unionByName(full)
