"""Secrets in texts, and the parts of credentials that only matter together.

Some strings give themselves away: a value assigned to a name such as `password`, an access
identifier of known form, a long run of hexadecimal digits.  Others, such as a user name, a
bare key or the address of a service, are everyday text unless the rest of a credential is
near.  Such weak candidates are joined with all parts in reach of them, and are reported
only next to the parts that complete them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written


class Kind(NamedTuple):
    """A kind of span: its part in a credential, its pattern, and the least and most characters of the
    pattern's `group` (0: the whole match)."""

    name: str
    part: str
    pattern: str
    group: int
    least: int
    most: int = 1 << 30


_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Reported wherever they occur.
SURE = (
    Kind("assign", "secret", "(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])" + _VALUE, 1, 6),
    Kind("access", "identifier", "AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", "secret", "[0-9a-f]{24,}", 0, 24),
)
#: Reported only where other parts complete them.
WEAK = (
    Kind("login", "identifier", "(?i:user_?name|user_?id|login|account_?id|client_?id|key_?id)" + _VALUE, 1, 3),
    Kind("value", "secret", "(?i:pwd|pass|passphrase|credentials?|_key|auth)" + _VALUE, 1, 6),
    Kind("key", "secret", "[A-Za-z0-9+/]{40,}", 0, 40, 40),
    Kind("endpoint", "endpoint", r"""(?i:https?|ftps?|s3|mysql|postgres(?:ql)?|mongodb|redis|amqps?)://[^\s"'<>,;]+""", 0, 12),
)
KINDS = SURE + WEAK
#: Parts that have to be in reach of a weak candidate.
COMPLETED_BY = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}
REACH = 200

_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def _running_totals(sizes: Column, together: int = 512) -> Column:
    """Cumulative sums of an array, by stretches, since each value added copies the array so far."""
    stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / together).cast("int")),
                            lambda k: F.slice(sizes, k * together + 1, F.lit(together)))

    def add(done: Column, stretch: Column) -> Column:
        own = F.aggregate(stretch, F.array(done["total"]), lambda sums, size: F.array_append(sums, F.element_at(sums, -1) + size))
        return F.struct(F.element_at(own, -1).alias("total"), F.array_append(done["sums"], F.slice(own, F.lit(2), F.lit(together))).alias("sums"))

    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<array<bigint>>").alias("sums"))
    return F.flatten(F.aggregate(stretches, start, add)["sums"])


def _found(text: Column, number: int) -> Column:
    """All spans of one kind, in code points, the leftmost first and none over another."""
    kind = KINDS[number]
    # Each piece is the text up to and with a match; the last one may be without.
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).*?(?:{kind.pattern}|\z)"), F.lit(0))
    ends = _running_totals(F.transform(pieces, lambda piece: F.length(piece).cast("bigint")))

    def span(piece: Column, end: Column) -> Column:
        size = F.length(F.regexp_extract(piece, kind.pattern, kind.group))
        start = end - F.length(F.regexp_extract(piece, kind.pattern, 0))
        return F.when(size.between(kind.least, kind.most), F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")))

    spans = F.filter(F.zip_with(pieces, ends, span), lambda s: s.isNotNull())
    return F.when(text.rlike(kind.pattern), spans.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def _completed(parts: DataFrame, reach: int) -> DataFrame:
    """Weak candidates with everything that completes them in reach.

    Both sides are dealt out by document and stretch of text.  A stretch has room for few spans, so
    neither a long document nor one full of candidates gathers in one task.
    """
    def by_stretch(rows: DataFrame, more: int) -> DataFrame:
        first, last = (F.expr(f"{edge} div {2 * reach}") for edge in (f"greatest(0, start - {more})", f"(end + {more})"))
        return rows.withColumn("stretch", F.explode(F.sequence(first, last)))

    part_of = F.element_at(F.array(*(F.lit(kind.part) for kind in KINDS)), F.col("kind") + 1)
    weak = by_stretch(parts.where(F.col("kind") >= len(SURE)).withColumn("part", part_of), reach)
    others = by_stretch(parts, 0).select("number", "stretch", F.col("start").alias("from"), F.col("end").alias("to"), F.col("kind").alias("other"), part_of.alias("other_part"))
    near = weak.join(others, ["number", "stretch"]).where(f"from <= end + {reach} and to >= start - {reach}")
    apart = (F.col("to") <= F.col("start")) | (F.col("from") >= F.col("end"))
    # A sure span over a candidate has reported it already.
    judged = near.groupBy("number", "start", "kind", "end", "part").agg(
        F.max(~apart & (F.col("other") < len(SURE))).alias("known"),
        *(F.max(apart & (F.col("other_part") == part)).alias(part) for part in COMPLETED_BY))
    complete = F.lit(False)
    for part, needed in COMPLETED_BY.items():
        this = F.col("part") == part
        for other in needed:
            this &= F.col(other)
        complete |= this
    return judged.where(~F.col("known") & complete).select("number", "start", "kind", "end")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """Spans of secrets in every text: `id_col` and ``spans``, an array of (``kind``, ``start``, ``end``).

    Places count code points, and ends are exclusive.  Spans are sorted by start, then in the order of
    :data:`KINDS`.  Sure kinds are reported wherever they occur.  Weak ones need other parts of a
    credential within `reach` characters: an identifier needs a secret and the reverse, an endpoint needs
    both.  Every row has a result of its own, also where ids are null or repeat; null and
    empty texts have no spans.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # Written once, numbers stay with their rows even when a task is run again.
    found = written(rows.select("id", F.monotonically_increasing_id().alias("number"),
                                F.coalesce(F.concat(*(_found(text, k) for k in range(len(KINDS)))), F.array().cast(_SPANS)).alias("spans")))
    weak = F.exists("spans", lambda s: s["kind"] >= len(SURE))
    parts = found.where(weak & (F.size("spans") > 1)).select("number", F.inline("spans"))
    linked = _completed(parts, reach).groupBy("number").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    sure = F.filter("spans", lambda s: s["kind"] < len(SURE))
    spans = F.array_sort(F.concat(sure, F.coalesce("linked", F.array().cast(_SPANS))))
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return found.join(linked, "number", "left").select(
        F.col("id").alias(id_col),
        F.transform(spans, lambda s: F.struct(F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
