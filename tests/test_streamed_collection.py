"""A collection kept current from streamed documents.  The texts are made up for the test."""

import shutil
import tempfile

from tessera.operators.retrieval import vector_top_k
from tessera.streaming.batches import table_stream
from tessera.streaming.corpus import maintain_collection, read_maintained

PAGE = "The quick brown fox jumps over the lazy dog. " * 40
OTHER = "Pack my box with five dozen liquor jugs, said the printer.\n\n" * 30
DELIVERIES = [
    [(9, "a", PAGE + "\f" + OTHER), (8, None, PAGE), (7, "b", None), (6, "b", "too short")],
    [(3, "a", " \n" + PAGE), (9, "a", PAGE + "\f" + OTHER), (12, None, PAGE)],  # an earlier copy, a repeat and a later copy
    [(2, "a", "short\f" + OTHER), (5, "c", PAGE), (3, "a", " \n" + PAGE)],
]


def test_streamed_pages_are_held_once(spark):
    source, store = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    seen, first_time = {}, True
    for rows in DELIVERIES:
        spark.createDataFrame(rows, "doc_id long, source string, text string").coalesce(1).write.mode("append").parquet(f"{source}/documents.parquet")
        for _ in range(2):  # the second run is a restart without new documents
            maintain_collection(table_stream(spark, source, "documents", 1), store, "texts").awaitTermination()
            for doc_id, origin, text in rows:
                for page, part in enumerate((text or "").split("\f"), 1):
                    if len(part.strip()) >= 20:
                        key = (origin, part.strip())
                        seen[key] = min(seen.get(key, (doc_id, page)), (doc_id, page))
            held = read_maintained(spark, store, "texts")
            chunks = held.orderBy("doc_id", "page", "chunk_no").collect()
            assert {(r.source, r.doc_id, r.page) for r in chunks} == {(origin, *place) for (origin, _), place in seen.items()}
            assert len({(r.doc_id, r.page, r.chunk_no) for r in chunks}) == len(chunks)
            for (_, text), (doc_id, page) in seen.items():
                mine = [r.text for r in chunks if (r.doc_id, r.page) == (doc_id, page)]
                assert all(c in text and c == c.strip() and len(c) <= 1000 for c in mine) and text.startswith(mine[0]) and text.endswith(mine[-1])
        if first_time:
            query = held.where("doc_id = 8 and chunk_no = 1").selectExpr("1L as query_id", "embedding")
            corpus = held.selectExpr("doc_id * 1000 + page * 100 + chunk_no as chunk_id", "embedding")
            assert vector_top_k(query, corpus, 1, "query_id", "chunk_id").first().similarity > 0.999
            first_time = False


def test_a_batch_run_again_replaces_its_first_attempt(spark):
    source, store = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(DELIVERIES[0], "doc_id long, source string, text string").coalesce(1).write.parquet(f"{source}/documents.parquet")
    run = lambda: maintain_collection(table_stream(spark, source, "documents"), store, "texts").awaitTermination()
    rows = lambda: sorted((r.doc_id, r.page, r.chunk_no, r.text) for r in read_maintained(spark, store, "texts").collect())
    run()
    before = rows()
    # Without the record of its commit, the batch counts as not done.
    shutil.move(f"{store}/texts/checkpoint/commits", f"{store}/commits_before")
    run()
    assert rows() == before and before
