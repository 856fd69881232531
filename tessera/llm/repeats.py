"""Removal of long passages that occur more than once anywhere in a corpus.

Repeats are found with a run-compressed Burrows-Wheeler transform:

1. *Dealing out.*  A string of `length` bytes always holds an anchor, the 64-byte
   gram with the smallest hash among its grams.  All strings that share an anchor
   form one span, and two equal strings lie in spans with equal anchors.  So each
   anchor's spans can be indexed by themselves, wherever they come from.
2. *Index.*  The spans of an anchor are laid side by side with the anchor in the
   same column.  Columns are sorted from right to left, which gives the order of
   suffixes of the transform.  Equal spans are one weighted row.
3. *Matching statistics.*  Neighbours with equal symbols before them stay
   neighbours one column further left and match by one byte more.  A match need
   therefore be measured only at the ends of runs of equal symbols.
4. *Groups too large for one task* take an exact way without an index.  Neighbouring
   strings are judged together, by hashes of the text that all of them hold and of the
   text that they cover; only where these leave it open, fewer are taken together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.passages import repeated_passages, spans_with_shared_anchor
from tessera.llm.rolling import SliceHash, byte_slices, joined_bytes
from tessera.llm.shipping import share_code
from tessera.llm.tables import row_and, written

GRAM = 64
MAX_GROUP = 1024
#: Strings judged together in larger groups, from the first look to the last.
TOGETHER = (48, 7, 1)
PIECE = 2 << 20
_PLACE = np.uint64((1 << 24) - 1)


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, begin, size, place of the anchor, anchor hash and content hash of every span."""
    hashes = SliceHash(data)
    grams = hashes.windows(GRAM)
    window, step = length - GRAM + 1, 1
    # The smallest hash of each window, the leftmost of equals.
    least = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)
    while 2 * step <= window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if window > step:
        least = np.minimum(least[:step - window], least[window - step:])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= offsets[row + 1])
    row = row[start]
    place = start + ((least[start] - start.astype(np.uint64)) & _PLACE).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    begin, end, place, row = start[first], start[last] + length if len(start) else first, place[first], row[first]
    return row, begin - offsets[row], end - begin, place - begin, grams[place], hashes.of(begin, end)


def _spans(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                data, offsets = joined_bytes(batch.column("text"))
                # A slice longer than a piece is one text; its pieces overlap so that each string lies in one of them.
                for at in range(0, len(data) - length + 1, PIECE):
                    piece = data[at:at + PIECE + length - 1]
                    if len(piece) < len(data):
                        offsets = np.array([0, len(piece)])
                    row, begin, size, lead, anchor, content = _anchors(piece, offsets, length)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc").take(pa.array(row)), pa.array(begin + at), pa.array(size.astype(np.int32)),
                         pa.array(lead.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                        names=["doc", "begin", "size", "lead", "anchor", "content"])
    return run


_SPAN_TYPE = "doc long, begin long, size int, lead int, anchor long, content long"


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every wanted span of every text."""
    for whole in batches:
        for batch in byte_slices(whole, "text"):
            wanted = batch.column("wanted")
            rows = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            spans = pa.RecordBatch.from_struct_array(wanted.flatten())
            data, offsets = joined_bytes(batch.column("text"))
            begin = offsets[rows] + spans.column("begin").to_numpy()
            end = begin + spans.column("size").to_numpy()
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [spans.column("anchor"), spans.column("content"), spans.column("lead"), spans.column("copies"),
                 spans.column("large"), pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                names=["anchor", "content", "lead", "copies", "large", "span"])


def repeated_parts(data: np.ndarray, offsets: np.ndarray, lead: np.ndarray, group: np.ndarray,
                   copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each span, the part covered by strings of `length` bytes that occur again in its group.

    The strings of a span overlap, so that part has no gaps.  Returns its begin and
    end; the end is 0 where nothing occurs again.
    """
    n, size, hashes = len(lead), np.diff(offsets), SliceHash(data)
    low = np.where(copies > 1, 0, size)
    high = np.where(copies > 1, size, 0)
    # A suffix that has ended sorts before all others; the ranks of the rest follow.
    rank = np.arange(n)
    for column in range(int((size - lead).max()) - 1, -int(lead.max()) - 1, -1):
        at = np.flatnonzero((column >= -lead) & (column < size - lead))
        here = offsets[at] + lead[at] + column
        order = np.argsort((group[at] * 256 + data[here]) * (2 * n) + rank[at])
        at, here = at[order], here[order]
        rank[at] = n + np.arange(len(at))
        rest = offsets[at + 1] - here
        long_enough = rest >= length
        if not long_enough.any():
            continue
        first = here == offsets[at]
        before = data[here - ~first]
        run_end = np.flatnonzero((group[at[1:]] == group[at[:-1]]) & long_enough[1:] & long_enough[:-1]
                                 & (first[1:] | first[:-1] | (before[1:] != before[:-1])))
        a, b = here[run_end], here[run_end + 1]
        same = hashes.of(a, a + length) == hashes.of(b, b + length)
        run_end, a, b = run_end[same], a[same], b[same]
        if not len(a):
            continue
        sure, most = np.full(len(a), length), np.minimum(rest[run_end], rest[run_end + 1])
        while (sure < most).any():
            half = (sure + most + 1) // 2
            equal = hashes.of(a, a + half) == hashes.of(b, b + half)
            sure, most = np.where(equal, half, sure), np.where(equal, most, half - 1)
        for rows, begin in ((at[run_end], a), (at[run_end + 1], b)):
            begin = begin - offsets[rows]
            np.minimum.at(low, rows, begin)
            np.maximum.at(high, rows, begin + sure)
    return np.where(high > 0, low, 0), high


def _index(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in (part for whole in batches for part in byte_slices(whole, "span")):
            # Rows come sorted by anchor: the last anchor's may go on in the next batch.
            anchors = batch.column("anchor").to_numpy()
            if not len(anchors):
                continue
            cut = int(np.flatnonzero(anchors == anchors[-1])[0])
            if cut:
                yield marked(pa.Table.from_batches([*kept, batch.slice(0, cut)]))
                kept = []
            elif kept and kept[-1].column("anchor")[-1].as_py() != anchors[0]:
                yield marked(pa.Table.from_batches(kept))
                kept = []
            kept.append(batch.slice(cut))
        if kept:
            yield marked(pa.Table.from_batches(kept))

    def marked(table: pa.Table) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches()[0]
        data, offsets = joined_bytes(batch.column("span"))
        anchors = batch.column("anchor").to_numpy()
        group = np.cumsum(np.append(0, anchors[1:] != anchors[:-1]))
        low, high = repeated_parts(data, offsets, batch.column("lead").to_numpy().astype(np.int64), group,
                                   batch.column("copies").to_numpy(), length)
        out = pa.RecordBatch.from_arrays([batch.column("anchor"), batch.column("content"), pa.array(low.astype(np.int32)),
                                          pa.array(high.astype(np.int32))], names=["anchor", "content", "low", "high"])
        return out.filter(pa.array(high > 0))
    return run


_MARK_TYPE = "anchor long, content long, low int, high int"


def _cells(length: int, width: int):
    """Cut spans into runs of at most `width` strings whose places relative to the anchor are fixed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, "span"):
                data, offsets = joined_bytes(batch.column("span"))
                lead = batch.column("lead").to_numpy().astype(np.int64)
                # Strings begin from 0 to `last`; the anchor then lies from `lead` down to `lead - last` bytes further on.
                last = np.diff(offsets) - length
                cell = (lead - last) // width
                count = lead // width - cell + 1
                row = np.repeat(np.arange(len(lead)), count)
                cell = cell[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = np.maximum(0, lead[row] - (cell + 1) * width + 1)
                end = np.minimum(last[row], lead[row] - cell * width) + length
                shared = offsets[row] + lead[row] - cell * width
                begin, hashes, take, raw = offsets[row] + first, SliceHash(data), pa.array(row), data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("anchor").take(take), batch.column("content").take(take), batch.column("copies").take(take),
                     pa.array((batch.column("at").to_numpy()[row] + first).astype(np.int32)), pa.array((lead[row] - first).astype(np.int32)),
                     pa.array(hashes.of(shared, shared + length - width + 1).view(np.int64)),
                     pa.array(hashes.of(begin, offsets[row] + end).view(np.int64)),
                     pa.array([raw[a:b] for a, b in zip(begin.tolist(), (offsets[row] + end).tolist())], pa.binary())],
                    names=["anchor", "content", "copies", "at", "lead", "shared", "covered", "span"])
    return run


_CELL_TYPE = "anchor long, content long, copies int, at int, lead int, shared long, covered long, span binary"


def _without_index(spans: DataFrame, length: int) -> DataFrame:
    """Marks of spans whose groups are too large to be indexed.

    Strings taken together are all repeated if the text they cover occurs again, and none
    is if the text that they share does not.
    """
    marks, left = None, spans.withColumn("at", F.lit(0))
    for width in TOGETHER:
        cells = written(left.select("anchor", "content", "copies", "at", "lead", "span").mapInArrow(_cells(length, width), _CELL_TYPE))
        covered = cells.groupBy("shared", "covered").agg(F.sum("copies").alias("same"), F.min(F.struct("anchor", "content", "at")).alias("one"))
        shared = covered.groupBy("shared").agg(F.sum("same").alias("all"), F.count("*").alias("texts")).where("all > 1")
        judged = cells.join(written(covered.join(shared, "shared").drop("all")), ["shared", "covered"])
        sure = judged.where("same > 1").select("anchor", "content", F.col("at").alias("low"), (F.col("at") + F.length("span")).alias("high"))
        marks = sure if marks is None else marks.unionByName(sure)
        # Of equal texts, one goes on for others to be compared with.
        left = (judged.where((F.col("texts") > 1) & (F.struct("anchor", "content", "at") == F.col("one")))
                .withColumn("copies", F.least("same", F.lit(2)).cast("int")))
    return marks.groupBy("anchor", "content").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def _remove(whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, marks in zip(batch.column("text"), batch.column("marks")):
                raw, runs = text.as_buffer().to_pybytes() if text.is_valid else b"", []
                for mark in sorted((m["from"], m["to"]) for m in marks.as_py() or ()):
                    if runs and mark[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], mark[1])
                    else:
                        runs.append([*mark])
                if whole_characters:
                    for cut in runs:
                        while cut[0] < cut[1] and raw[cut[0]] & 0xC0 == 0x80:
                            cut[0] += 1
                        while cut[1] > cut[0] and cut[1] < len(raw) and raw[cut[1]] & 0xC0 == 0x80:
                            cut[1] -= 1
                edges = [0, *(x for cut in runs for x in cut), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"from": a, "to": b} for a, b in runs if a < b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))],
                names=["row", "text", "kept", "removed"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   whole_characters: bool = False, max_group: int = MAX_GROUP, words: int | None = None) -> DataFrame:
    """Take out each byte covered by a string of `length` bytes that also starts elsewhere.

    Texts count as UTF-8, matches never cross texts, and all strings are judged on
    the input.  With `words`, passages of so many words that also start elsewhere go
    as well, however few bytes they have.  Returns the columns of `docs` (its own
    `kept` and `removed` are replaced) with

    * ``kept``: the remaining bytes as binary; with ``whole_characters`` only
      characters that are covered in full go, so the rest is valid UTF-8;
    * ``removed``: the removed runs, an array of (from, to) byte positions.

    Null and short texts keep everything (null becomes empty).  Equal rows are
    copies of each other like any other equal texts; the id may repeat or be null.
    """
    share_code(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("kept", "removed")]
    others = F.struct(F.lit(0).alias("-"), *(F.col(c) for c in columns if c != text_col))
    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc"), others.alias("row"), F.col(text_col).cast("string").alias("text"))
    found = spans_with_shared_anchor(written(rows.select("doc", "text").mapInArrow(_spans(length), _SPAN_TYPE)))

    distinct = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "begin", "size", "lead")).alias("one"))
    groups = distinct.groupBy("anchor").agg(F.count("*").alias("spans"))
    repeated = distinct.join(groups, "anchor")
    # An anchor's only span, found several times, needs no comparison.
    alone = repeated.where("spans = 1").select("anchor", "content", F.lit(0).alias("low"), F.col("one.size").alias("high"))
    wanted = (repeated.where("spans > 1")
              .select(F.col("one.doc").alias("doc"), F.struct(
                  "anchor", "content", "one.begin", "one.size", "one.lead", F.least("copies", F.lit(2)).cast("int").alias("copies"),
                  (F.col("spans") > max_group).alias("large")).alias("span"))
              .groupBy("doc").agg(F.collect_list("span").alias("wanted")))
    spans = written(rows.join(wanted, "doc").select("text", "wanted")
                    .mapInArrow(_cut_spans, "anchor long, content long, lead int, copies int, large boolean, span binary"))

    indexed = (spans.where("not large").repartition("anchor").sortWithinPartitions("anchor")
               .select("anchor", "content", "lead", "copies", "span").mapInArrow(_index(length), _MARK_TYPE))
    counted = _without_index(spans.where("large"), length)

    marks = (found.join(indexed.unionByName(counted).unionByName(alone), ["anchor", "content"])
             .select("doc", F.struct((F.col("begin") + F.col("low")).alias("from"), (F.col("begin") + F.col("high")).alias("to")).alias("mark")))
    if words:
        marks = marks.unionByName(repeated_passages(rows, words))
    marks = marks.groupBy("doc").agg(F.collect_set("mark").alias("marks"))
    done = (rows.join(marks, "doc", "left").select("row", "text", "marks")
            .mapInArrow(_remove(whole_characters), row_and(rows, "text string, kept binary, removed array<struct<`from`:long,`to`:long>>")))
    return done.select(*(F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in columns), "kept", "removed")
