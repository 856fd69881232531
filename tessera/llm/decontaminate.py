"""Benchmark passages in training texts, found even where some words were replaced.

Words are hashed, and masks with fixed gaps pick some of eight neighbouring words.
A replaced word that falls into a gap changes nothing.  Equal picks in a text and a
benchmark item give the place where both may overlap; there, the words themselves
are compared.  The two masks leave no stretch of 13 words unnoticed in which up
to two words, a fifth rounded down, differ.  Items of fewer words have masks of their
own length, one of which avoids whatever words may be replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rolling import SliceHash, byte_slices, joined_bytes, mix
from tessera.llm.shipping import share_code

MASKS = ("11101011", "11001111")
OVERLAP_WORDS = 13
SIMILARITY = 0.8
#: Items of fewer words have to be found word for word.
LEAST_CHANGED = 8
SLICE_CHARS = 8 << 20
#: Equal picks that are looked at together.
PAIRS = 1 << 20

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to letters and digits.

    ASCII signs, no-break spaces, quotation marks and other general punctuation do not.
    """
    word = _IS_WORD[data]
    following = np.append(data[1:], 0)
    wide = np.flatnonzero((data == 0xE2) & (following >> 1 == 0x40))  # U+2000 to U+207F
    for k in range(3):
        word[np.minimum(wide + k, len(data) - 1)] = False
    narrow = np.flatnonzero((data == 0xC2) & ~np.isin(following, (0xAA, 0xB5, 0xBA)))  # U+0080 to U+00BF but for letters
    word[narrow], word[np.minimum(narrow + 1, len(data) - 1)] = False, False
    east = np.flatnonzero((data == 0xE3) & (following == 0x80) | (data == 0xEF) & (following == 0xBC))
    if len(east):
        # U+3000 to U+303F but for the letters 々〆〇, and the wide forms of ASCII signs.
        third = data[np.minimum(east + 2, len(data) - 1)]
        signs = np.where(data[east] == 0xE3, ~np.isin(third, (0x85, 0x86, 0x87)), (third < 0x90) | (third > 0x99) & (third < 0xA1) | (third > 0xBA))
        for k in range(3):
            word[np.minimum(east[signs] + k, len(data) - 1)] = False
    return word


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin: Chinese, Japanese, Thai, Lao, Burmese and Khmer."""
    at = np.flatnonzero((data >= 0xE0) & (data <= 0xF0))
    lead, then = data[at], data[np.minimum(at + 1, len(data) - 1)]
    return at[(lead >= 0xE3) & (lead <= 0xE9) | (lead == 0xE0) & (then >= 0xB8) & (then <= 0xBB)
              | (lead == 0xE1) & ((then <= 0x82) | (then == 0x9E) | (then == 0x9F)) | (lead == 0xEF) & (then >= 0xA4) & (then <= 0xAB)
              | (lead == 0xF0) & (then >= 0xA0)]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and where each text's words begin.

    Words are runs of letters and digits; in scripts without spaces, each character is one.
    """
    data, offsets = joined_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    word = letter_bytes(data)
    first = word.copy()
    first[1:] &= ~word[:-1]
    alone = _unspaced(data)
    after = alone + np.where(data[alone] == 0xF0, 4, 3)
    for cut in (offsets[1:-1], alone, after):
        cut = cut[cut < len(data)]
        first[cut] = word[cut]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    starts = np.flatnonzero(first)
    return SliceHash(data).of(starts, np.flatnonzero(last) + 1), np.searchsorted(starts, offsets)


def spaced_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words that a mask picks from each place that has room for it."""
    n = len(words) - len(mask) + 1
    total = np.zeros(max(0, n), np.uint64)
    for k, picked in enumerate(mask):
        if picked == "1" and n > 0:
            total = (total ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(total)


def whole_masks(n: int) -> list[str]:
    """Masks over an item of `n` words, one of which picks none of the words that may be replaced."""
    replaced = int(n - SIMILARITY * n) if n >= LEAST_CHANGED else 0
    if not replaced:
        return ["1" * n]
    # Of two parts more than there are replaced words, two at least are untouched.
    part = [k * (replaced + 2) // n for k in range(n)]
    return ["".join("01"[p in pair] for p in part) for pair in combinations(range(replaced + 2), 2)]


class _Index:
    """Spaced hashes of a slice of the benchmark, sorted, with the place of each."""

    def __init__(self, texts: list[str | None]):
        self.words, self.begins = hashed_words(pa.array(texts, pa.string()))
        self.seeds = []
        sizes = np.diff(self.begins)
        for mask in MASKS:
            self._add(mask, self._inside(np.arange(max(0, len(self.words) - len(mask) + 1)), self.begins, mask))
        for n in np.unique(sizes[(sizes > 0) & (sizes < OVERLAP_WORDS)]).tolist():
            for mask in whole_masks(n):
                self._add(mask, self.begins[:-1][sizes == n])

    def _add(self, mask: str, at: np.ndarray) -> None:
        hashes = spaced_hashes(self.words, mask)
        order = at[np.argsort(hashes[at])]
        shift = np.uint64(64 - min(22, len(order).bit_length() + 8))
        few = np.zeros(1 << 64 - int(shift), bool)
        few[(hashes[order] >> shift).astype(np.int64)] = True
        self.seeds.append((mask, hashes[order], order, few, shift))

    @staticmethod
    def _inside(at: np.ndarray, begins: np.ndarray, mask: str) -> np.ndarray:
        own = np.searchsorted(begins, at, side="right")
        return at[at + len(mask) <= begins[np.minimum(own, len(begins) - 1)]]

    def overlaps(self, words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first word and number of words of each overlap, and how many of them are equal."""
        # A text and an item may lie over each other in few ways, but share many picks in each, so the
        # ways are told apart a part of the picks at a time.
        ways, before = [np.zeros(0, np.int64)], len(self.words)
        width = len(words) + before + 1
        for mask, seeds, places, few, shift in self.seeds:
            hashes = spaced_hashes(words, mask)
            at = np.flatnonzero(few[(hashes >> shift).astype(np.int64)])
            at = self._inside(at, begins, mask)
            low, high = np.searchsorted(seeds, hashes[at]), np.searchsorted(seeds, hashes[at], side="right")
            ends, first = np.cumsum(high - low), 0
            while first < len(at):
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS, side="right")))
                part = slice(first, last)
                count = (high - low)[part]
                place = places[np.repeat(low[part], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
                own = np.repeat(at[part], count)
                text, item = (np.searchsorted(b, x, side="right") - 1 for b, x in ((begins, own), (self.begins, place)))
                ways.append(np.unique((text * len(self.begins) + item) * width + own - place + before))
                first = last
        both, shifts = np.divmod(np.unique(np.concatenate(ways)), width)
        for t, i, shift in zip(*(x.tolist() for x in (*np.divmod(both, len(self.begins)), shifts - before))):
            low = max(self.begins[i], begins[t] - shift)
            high = min(self.begins[i + 1], begins[t + 1] - shift)
            same = self.words[low:high] == words[low + shift:high + shift]
            width = min(OVERLAP_WORDS, int(self.begins[i + 1] - self.begins[i]))
            if len(same) < width:
                continue
            total = np.concatenate([[0], np.cumsum(same)])
            good = np.flatnonzero(total[width:] - total[:-width] >= (SIMILARITY * width if width >= LEAST_CHANGED else width))
            if len(good):
                first, end = int(good[0]), int(good[-1]) + width
                yield t, i, int(low + shift - begins[t]) + first, end - first, int(total[end] - total[first])


_RESULT = "doc_id {0}, item_id {1}, first_word long, words long, equal_words long"


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Documents that hold a passage of a benchmark item, a row for each such pair and place.

    A passage is 13 words in a row (or a whole shorter item) of which at least 80 % are
    equal; items under eight words have to be equal in full.  Returns ``doc_id``, ``item_id``, ``first_word`` and ``words`` (the
    place in the text) and ``equal_words``.  Null texts and items hold nothing.

    The benchmark is sent to all tasks in slices of about `slice_chars` characters, so
    a larger one means more passes over the documents, not more memory.
    """
    spark = docs.sparkSession
    share_code(spark)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // slice_chars) or 1
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((rows, "doc"), (items, "item"))]

    def search(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        shared = spark.sparkContext.broadcast((own.column("item").to_pylist(), _Index(own.column("text").to_pylist())))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for whole in batches:
                for batch in byte_slices(whole, "text"):
                    found = list(index.overlaps(*hashed_words(batch.column("text"))))
                    if found:
                        text, item, *numbers = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc").take(pa.array(text)), pa.array([names[i] for i in item], own.schema.field("item").type),
                             *(pa.array(x, pa.int64()) for x in numbers)], names=["doc_id", "item_id", "first_word", "words", "equal_words"])

        return rows.mapInArrow(run, _RESULT.format(*kinds))

    out = search(0)
    for part in range(1, parts):
        out = out.unionByName(search(part))
    return out
