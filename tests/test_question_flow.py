"""Hand-made cases of the question flow and of the vector store."""

import tempfile

import numpy as np
from tessera.operators import retrieval as rt
from tessera.sources.collections import append_to_collection, read_collection


def test_questions_without_hits_fail_and_get_fallback_results(spark):
    hits = spark.createDataFrame([(1, 7, 1, True)], "q long, chunk long, rank int, ok boolean")
    questions = spark.createDataFrame([(1,), (2,), (2,)], "q long")
    verdicts = rt.relevance_gate(hits, "q", "ok", questions)
    assert {tuple(r) for r in verdicts.collect()} == {(1, 1, 1, "pass"), (2, 0, 0, "fail")}
    external = spark.createDataFrame([(1, 70), (2, 80)], "q long, item long")
    found = rt.append_fallback(hits.where("ok"), verdicts, external, "q", "rank", "chunk", "item", "item")
    assert {tuple(r) for r in found.collect()} == {(1, 1, "corpus", 7), (2, 1, "web", 80)}


def test_collections_grow_and_can_be_reopened(spark):
    store = tempfile.mkdtemp(prefix="run-")
    rows = spark.createDataFrame([(1, [0.5]), (1, [0.5]), (2, None)], "chunk_id long, embedding array<float>")
    texts = spark.createDataFrame([("a",)], "text string")
    append_to_collection(rows, store, "main")
    append_to_collection(texts, store, "notes")
    assert read_collection(spark, store, "main").count() == 3
    append_to_collection(rows, store, "main")
    again = read_collection(spark.newSession(), store, "main")
    assert again.columns == ["collection", "chunk_id", "embedding"] and again.count() == 6
    assert [tuple(r) for r in read_collection(spark, store, "notes").collect()] == [("notes", "a")]


def test_few_questions_leave_the_corpus_in_place(spark):
    rng = np.random.default_rng(2)
    corpus = spark.createDataFrame([(i, v) for i, v in enumerate(rng.normal(size=(300, 8)).tolist())] + [(300, None), (301, [0.0] * 8)],
                                   "id long, embedding array<double>").repartition(5)
    questions = corpus.where("id < 12")
    sent = rt.vector_top_k(questions, corpus, 4, "id", "id", exclude_self=True)
    blocks = rt.vector_top_k(questions, corpus, 4, "id", "id", exclude_self=True, block_rows=10)
    plan = sent._jdf.queryExecution().executedPlan().toString()
    assert "CoGroup" not in plan and "MapInPandas" in plan
    rounded = [sorted((r.qid, r.rank, r.cid, round(r.similarity, 9)) for r in hits.collect()) for hits in (sent, blocks)]
    assert rounded[0] == rounded[1] and len(rounded[0]) == 48
    assert rt.vector_top_k(questions.limit(0), corpus, 4, "id", "id").isEmpty()
