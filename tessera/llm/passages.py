"""Passages of a number of words that occur more than once anywhere in a corpus.

A passage always holds an anchor, the shorter run of words with the smallest hash
among its own.  Neighbouring passages that share an anchor form one span, and equal
passages lie in spans with equal anchors.  So passages need only be compared one by
one where an anchor occurs in different spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.decontaminate import letter_bytes
from tessera.llm.rolling import SliceHash, byte_slices, joined_bytes
from tessera.llm.tables import written

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[*range(0x09, 0x0E), 0x20]] = True


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of all words, and where each text's words begin.

    White space divides words; each counts from its first letter or digit to its last.
    """
    breaks = _IS_SPACE[data].astype(np.int64)
    breaks[:-1] += (data[:-1] == 0xC2) & (data[1:] == 0xA0)  # no-break space
    inner = offsets[1:-1]
    np.add.at(breaks, inner[inner < len(data)], 1)
    letters = np.flatnonzero(letter_bytes(data))
    word = np.cumsum(breaks)[letters]
    new = np.flatnonzero(word[1:] != word[:-1]) + 1
    starts = letters[np.append(0, new)] if len(letters) else letters
    ends = letters[np.append(new, len(letters)) - 1] + 1 if len(letters) else letters
    return starts, ends, np.searchsorted(starts, offsets)


def _spans(words: int):
    gram = words // 3 + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                data, offsets = joined_bytes(batch.column("text"))
                starts, ends, begins = spaced_words(data, offsets)
                first = np.arange(max(0, len(starts) - words + 1))
                row = np.searchsorted(begins, first, side="right") - 1
                inside = first + words <= begins[np.minimum(row + 1, len(begins) - 1)]
                if not inside.any():
                    continue
                hashes = SliceHash(data)
                grams = hashes.of(starts[:len(starts) - gram + 1], ends[gram - 1:])
                place = first + np.lib.stride_tricks.sliding_window_view(grams, words - gram + 1).argmin(axis=1)
                first, row, place = first[inside], row[inside], place[inside]
                new = np.flatnonzero((place[1:] != place[:-1]) | (row[1:] != row[:-1])) + 1
                low, high = np.append(0, new), np.append(new, len(first)) - 1
                begin, end, row = starts[first[low]], ends[first[high] + words - 1], row[low]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(row)), pa.array(begin - offsets[row]), pa.array(end - begin),
                     pa.array(grams[place[low]].view(np.int64)), pa.array(hashes.of(begin, end).view(np.int64))],
                    names=["doc", "begin", "size", "anchor", "content"])
    return run


def _single(words: int):
    """Every passage of the wanted spans, with its place in the span."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                wanted = batch.column("wanted")
                rows = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
                spans = pa.RecordBatch.from_struct_array(wanted.flatten())
                data, offsets = joined_bytes(batch.column("text"))
                starts, ends, _ = spaced_words(data, offsets)
                begin = offsets[rows] + spans.column("begin").to_numpy()
                first = np.searchsorted(starts, begin)
                count = np.searchsorted(ends, begin + spans.column("size").to_numpy()) - first - words + 2
                span = np.repeat(np.arange(len(first)), count)
                first = first[span] + np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count)
                low, high, take = starts[first], ends[first + words - 1], pa.array(span)
                yield pa.RecordBatch.from_arrays(
                    [*(spans.column(name).take(take) for name in ("anchor", "content", "copies")), pa.array(low - begin[span]),
                     pa.array(high - begin[span]), pa.array(SliceHash(data).of(low, high).view(np.int64))],
                    names=["anchor", "content", "copies", "low", "high", "passage"])
    return run


def spans_with_shared_anchor(found: DataFrame) -> DataFrame:
    """The spans, written to a table, whose anchor occurs more than once.

    No other span can repeat.  They are most of a usual corpus, so they go before spans are
    grouped, compared and joined again."""
    shared = found.groupBy("anchor").agg(F.count("*").alias("all")).where("all > 1").select("anchor")
    return written(found.join(shared, "anchor", "left_semi"))


def repeated_passages(rows: DataFrame, words: int) -> DataFrame:
    """Byte ranges of `rows` (doc, text) covered by passages of `words` words that also start elsewhere.

    Returns ``doc`` and ``mark``, a struct of from and to; marks may overlap.
    """
    found = spans_with_shared_anchor(written(
        rows.select("doc", "text").mapInArrow(_spans(words), "doc long, begin long, size long, anchor long, content long")))
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "begin", "size")).alias("one"))
    groups = distinct.groupBy("anchor").agg(F.count("*").alias("spans"))
    repeated = distinct.join(groups, "anchor")
    # An anchor's only span, found several times, needs no comparison.
    alone = repeated.where("spans = 1").select("anchor", "content", F.lit(0).cast("long").alias("low"), F.col("one.size").alias("high"))
    wanted = (repeated.where("spans > 1")
              .select(F.col("one.doc").alias("doc"), F.struct("anchor", "content", "copies", "one.begin", "one.size").alias("span"))
              .groupBy("doc").agg(F.collect_list("span").alias("wanted")))
    single = written(rows.join(wanted, "doc").select("text", "wanted")
                     .mapInArrow(_single(words), "anchor long, content long, copies long, low long, high long, passage long"))
    again = single.groupBy("passage").agg(F.sum("copies").alias("all")).where("all > 1").select("passage")
    # All passages of a span hold its anchor, so what they cover has no gaps.
    compared = single.join(again, "passage").groupBy("anchor", "content").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return (found.join(compared.unionByName(alone), ["anchor", "content"])
            .select("doc", F.struct((F.col("begin") + F.col("low")).alias("from"), (F.col("begin") + F.col("high")).alias("to")).alias("mark")))
