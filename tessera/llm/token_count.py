"""Token counts of texts by a public tokenizer file, for budgets and context limits.

Byte-level tokenizers never join a word to the white space after it.  Texts are cut
there, the library encodes each distinct piece once, in batches of about equal
size, and only lengths are kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rolling import byte_slices
from tessera.llm.shipping import share_code
from tessera.llm.tables import row_and

BATCH_CHARS = 1 << 19
CACHED_PIECES = 1 << 20
#: Both the tokenizers' rules and Python's agree on these characters.
_AFTER_WORD = re.compile(r"(?<=\S)(?=[ \t\n\r])")


class _Counter:
    """Lengths of encoded texts; `splits` says whether cutting before white space keeps them."""

    def __init__(self, model: bytes, kind: str):
        self.known: dict[str, int] = {"": 0}
        if kind == ".model":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            self.splits = False
            self.count = lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
        elif kind == ".json":
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given this task one core
            import tokenizers

            tokenizer = tokenizers.Tokenizer.from_str(model.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            about = json.loads(model)
            words = about.get("pre_tokenizer") or {}
            self.splits = (words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space")
                           and not about.get("normalizer")
                           and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                                       for t in about.get("added_tokens", [])))
            self.count = lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            raise ValueError(f"a tokenizer file ends in .json or .model, not {kind!r}")


    def count_all(self, texts: list[str]) -> list[int]:
        """Lengths of whole texts."""
        if not self.splits:
            return [n for batch in balanced(texts) for n in self.count(batch)]
        known = self.known
        pieces = [_AFTER_WORD.split(text) for text in texts]
        if len(known) > CACHED_PIECES:
            known.clear()
        new = list({piece for own in pieces for piece in own} - known.keys())
        for batch in balanced(new):
            known.update(zip(batch, self.count(batch)))
        return [sum(map(known.__getitem__, own)) for own in pieces]


def balanced(texts: list[str], size: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Batches of about `size` characters; a longer text stands alone."""
    batch: list[str] = []
    waiting = 0
    for text in texts:
        if batch and waiting + len(text) > size:
            yield batch
            batch, waiting = [], 0
        batch.append(text)
        waiting += len(text)
    if batch:
        yield batch


@lru_cache(maxsize=2)
def _counter(model: bytes, kind: str) -> _Counter:
    return _Counter(model, kind)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """Add (or replace) `out_col`, the number of tokens of each whole text.

    `tokenizer_file` ends in .json (tokenizers) or .model (sentencepiece).  No begin, end
    or padding tokens are added, and nothing is truncated.  Null and empty texts have none.
    A tokenizer whose words may span white space gets whole texts.
    """
    share_code(docs.sparkSession)
    with open(tokenizer_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = os.path.splitext(tokenizer_file)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value, kind)
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                counts = counter.count_all([text or "" for text in batch.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(counts, pa.int64())], names=["row", out_col])

    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != out_col)).alias("row"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, row_and(rows, f"`{out_col}` long")).select("row.*", out_col)
