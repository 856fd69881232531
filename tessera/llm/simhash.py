"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared through an embedding: each is cut into 32 segments of two
bits, and the number of set bits per segment makes a point.  The Manhattan distance
of two points never exceeds the number of differing bits.  A grid over groups of
segments brings together all points within that distance, the distance sorts out
most other pairs, and the bits themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.rolling import byte_slices
from tessera.llm.shipping import share_code
from tessera.session import ensure_checkpoint_dir

SEED = 42
LOW_BITS = 0x5555555555555555
#: Points of a grid cell are compared in pairs up to this many, about where trying all near fingerprints costs less.
MAX_CELL = 4096


def _shingle_hashes(text: bytes, width: int) -> list[int]:
    """Hashes of all runs of `width` words, repeats included; of the whole text if it has fewer words."""
    words = text.lower().split()  # for bytes: A-Z and ASCII white space only
    if not words:
        return []
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(0, len(words) - width)
    cuts = zip(starts[:last + 1].tolist(), ends[min(width, len(words)) - 1:].tolist())
    return [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in cuts]


def simhash(text: bytes, width: int = 3) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half the shingle hashes; 0 without words."""
    hashes = np.array(_shingle_hashes(text, width), ">u8")
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """Id and ``fingerprint`` (a signed long) of every whole text; null counts as empty."""
    share_code(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                found = [simhash(text or b"", width) for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment in unary (00, 01, 11), so that distances are differing bits again."""
    high, low = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS)), bits.bitwiseAND(F.lit(LOW_BITS))
    return high.bitwiseOR(low).bitwiseOR(F.shiftleft(high.bitwiseAND(low), 1))


def _grid_masks(max_bits: int) -> list[int]:
    """Masks over three of `max_bits` + 3 groups of segments: changed bits leave at least three groups alone."""
    groups = [sum(3 << 2 * int(k) for k in part) for part in np.array_split(np.arange(32), max_bits + 3)]
    masks = [a | b | c for a, b, c in combinations(groups, 3)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_fingerprints(prints: DataFrame, max_bits: int = 2, max_cell: int = MAX_CELL) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints, a < b, that differ in at most `max_bits` bits.

    `prints` has each fingerprint once.  Cells of the grid with over `max_cell` points
    are not compared in pairs: their fingerprints look up every value within reach.
    """
    cells = (prints.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("point"))
             .select("*", F.posexplode(F.array(*(F.lit(mask) for mask in _grid_masks(max_bits)))).alias("grid", "mask"))
             .select("grid", F.col("point").bitwiseAND(F.col("mask")).alias("cell"), "point", "fingerprint"))
    full = cells.groupBy("grid", "cell").count().where(F.col("count") > max_cell).select("grid", "cell").checkpoint()
    a, b = (cells.join(full, ["grid", "cell"], "left_anti").select("grid", "cell", F.col("point").alias(f"point_{x}"),
                                                                   F.col("fingerprint").alias(x)) for x in "ab")
    pairs = (a.join(b, ["grid", "cell"])
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("point_a").bitwiseXOR(F.col("point_b"))) <= max_bits)
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b"))
    if full.isEmpty():
        return pairs.distinct()
    tried = cells.join(full, ["grid", "cell"], "left_semi").select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).distinct()
    for _ in range(max_bits):
        flip = F.explode(F.expr("concat(array(0L), transform(sequence(0, 63), k -> shiftleft(1L, k)))"))
        tried = tried.withColumn("flip", flip).select("a", F.col("b").bitwiseXOR(F.col("flip")).alias("b"))
    tried = tried.where("a <> b")
    found = tried.join(prints.select(F.col("fingerprint").alias("b")), "b")
    return pairs.unionByName(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row per document: `id_col`, ``fingerprint`` (signed long) and
    ``component``, the smallest id that links of at most `max_bits` differing bits
    reach.  Documents without words have fingerprint 0 and link like others.  Copies
    are one node of the graph, so a thousand copies cost no more than one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = fingerprints(docs, id_col, text_col, width).checkpoint()
    prints = own.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    found = components(near_fingerprints(prints, max_bits))
    first = found.join(prints.withColumnRenamed("fingerprint", "node"), "node")
    lowest = first.groupBy("component").agg(F.min("first").alias("lowest"))
    groups = (first.join(lowest, "component").select(F.col("node").alias("fingerprint"), "lowest")).checkpoint()
    known = prints.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "first").alias("component")).checkpoint()
    return own.join(known, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component")
