"""Ranked search by words, term at a time with a limited number of accumulators.

A query's terms are taken from the rarest to the most frequent.  Each adds to the scores
of the documents that hold it, kept in accumulators.  Once all terms that are left could
not lift a new document to the k-th best score so far, no accumulator is added any more,
and the remaining terms only complete the scores of documents that have one.

Each task does this for its own part of the documents, with statistics of them all, and
sends the best of its part.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.rolling import byte_slices
from tessera.llm.shipping import share_code
from tessera.llm.tables import written

PIECE = 1 << 20
SLICE_CHARS = 8 << 20

_TERM_BYTES = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_LOWER = bytes((b | 0x20 if 0x41 <= b <= 0x5A else b) if b in _TERM_BYTES else 0x20 for b in range(256))
_BREAK = re.compile(b"[^0-9A-Za-z\x80-\xff]")


def terms(text: bytes) -> Iterator[list[bytes]]:
    """Lower-case terms of UTF-8 text in order, about a million bytes at a time.

    A term is a run of ASCII letters, digits and characters beyond ASCII; only A to Z change case.
    """
    at = 0
    while at < len(text):
        cut = _BREAK.search(text, at + PIECE)
        end = cut.start() if cut else len(text)
        yield text[at:end].translate(_LOWER).split()
        at = end


def _count_terms(shared):
    """Size of every document that has terms, and how often it holds each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                at, sizes, ends, found, times = [], [], [0], [], []
                for k, text in enumerate(batch.column("text")):
                    size, counts = 0, Counter()
                    for part in terms(text.as_buffer().to_pybytes()) if text.is_valid else ():
                        size += len(part)
                        counts.update(map(known, part))
                    if size:
                        counts.pop(None, None)
                        at.append(k)
                        sizes.append(size)
                        found += counts.keys()
                        times += counts.values()
                        ends.append(len(found))
                lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times))
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(at, pa.int64())), pa.array(sizes, pa.int64()), *lists],
                                                 names=["doc", "size", "terms", "times"])
    return run


class _Postings:
    """The documents that hold each term in one batch, with what the term adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        self.ids = batch.column("doc")
        order = pc.sort_indices(self.ids, null_placement="at_end").to_numpy()
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        lists = batch.column("terms")
        doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        term = lists.flatten().to_numpy()
        times = batch.column("times").flatten().to_numpy().astype(np.int64)
        size = 50 + 50 * batch.column("size").to_numpy() * documents // all_terms
        gain = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * size[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.gain = doc[order], gain[order]
        self.begins = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(np.diff(self.begins))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gain, self.begins[held])

    def scores(self, wanted: np.ndarray, k: int, bar: int) -> np.ndarray:
        """Scores for the terms `wanted`, the rarest first: exact for all documents that can be among the best
        `k` and reach `bar`."""
        score = np.zeros(len(self.ids), np.int64)
        left = np.cumsum(self.most[wanted][::-1])[::-1]
        for j, term in enumerate(wanted.tolist()):
            held = slice(self.begins[term], self.begins[term + 1])
            doc, gain = self.doc[held], self.gain[held]
            if left[j] >= bar:
                score[doc] += gain
                if len(score) > k:
                    bar = max(bar, int(np.partition(score, -k)[-k]))
            else:
                known = score[doc] > 0
                score[doc[known]] += gain[known]
        return score


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, queries, weights, documents, all_terms = shared.value
        best = np.zeros((len(queries), k), np.int64)  # the highest scores so far, of every query
        for batch in batches:
            postings = _Postings(batch, weights, documents, all_terms)
            item, doc, score = [], [], []
            for q, wanted in enumerate(queries):
                scores = postings.scores(wanted, k, int(best[q].min()))
                at = np.flatnonzero(scores >= max(1, best[q].min()))
                at = at[np.lexsort((postings.place[at], -scores[at]))[:k]]
                best[q] = np.sort(np.append(best[q], scores[at]))[-k:]
                item.append(np.full(len(at), q))
                doc.append(at)
                score.append(scores[at])
            if item:
                yield pa.RecordBatch.from_arrays(
                    [items.take(pa.array(np.concatenate(item))), postings.ids.take(pa.array(np.concatenate(doc))), pa.array(np.concatenate(score))],
                    names=["item_id", "doc_id", "score"])
    return run


def top_documents(docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """The `k` documents that best match the text of each item, exactly.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  A document's score sums,
    over the item's distinct terms, the term's rarity times its damped frequency, which
    counts less in long documents; all is whole-number arithmetic.  Documents that share no
    term with an item are not returned for it, and equal scores go to the smaller id (null
    last).  Texts that are null or hold no term take no part.  Items of one id are one item;
    documents that repeat an id are ranked each by itself.

    Items are sent to all tasks in slices of about `slice_chars` characters.  The documents are
    read once a slice, and what the slice's terms say of them is written below the shared folder.
    """
    spark = docs.sparkSession
    share_code(spark)
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text")).where("text is not null")
    slices = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // slice_chars) or 1
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    doc_type, item_type = rows.schema["doc"].dataType.simpleString(), asked.schema["item"].dataType.simpleString()

    def search(part: int) -> DataFrame:
        own = asked.where(F.pmod(F.xxhash64("item"), F.lit(slices)) == part).toArrow().combine_chunks()
        wanted: dict = {}
        for item, text in zip(own.column("item").to_pylist(), own.column("text").to_pylist()):
            wanted.setdefault(item, set()).update(term for piece in terms(text) for term in piece)
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*wanted.values())))}
        index = written(rows.mapInArrow(_count_terms(spark.sparkContext.broadcast(vocabulary)),
                                        f"doc {doc_type}, size long, terms array<int>, times array<int>"))
        documents, all_terms = index.agg(F.count("*"), F.sum("size")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        # One count for each term of the slice's items, however many documents there are.
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)
        queries = [np.array(sorted((vocabulary[t] for t in own_terms), key=lambda t: (holding[t], t)), np.int64) for own_terms in wanted.values()]
        shared = spark.sparkContext.broadcast((pa.array(wanted, own.schema.field("item").type), queries, weights, documents, all_terms or 1))
        return index.mapInArrow(_search(shared, k), f"item_id {item_type}, doc_id {doc_type}, score long")

    found = search(0)
    for part in range(1, slices):
        found = found.unionByName(search(part))
    # Every task sends up to k documents an item; these are thinned out by parts before they meet.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(16)))
    thinned = parts.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order))).where(F.col("rank") <= k)
    ranked = thinned.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
