"""Odd and empty tables with clashing column names, held-out accuracy, and the corpus pipeline."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import byte_bpe, chat, decontaminate, html_text, queries, quality, repeats, simhash, token_count, vector_search, warc

#: Names that operators use for their own columns.
CLASHING = ("row", "id", "doc", "digest", "kept", "removed", "marks", "fingerprint", "component", "token_ids", "decoded", "n_tokens",
            "n_bytes", "score", "keep", "label", "words", "presence", "meta", "part", "begin", "size", "rank", "payload", "chunk")


def odd_documents(spark, rows=None):
    if rows is None:
        rows = [(1, None), (1, None), (None, "no id"), (2, ""), (3, "word " * 20_000), (4, "twice"), (4, "twice")]
    docs = spark.createDataFrame([(*r, "en", None) for r in rows], "doc_id long, text string, lang string, source string")
    return docs.withColumns({name: F.lit("own") for name in CLASHING})


def encoded(spark, docs):
    ranks = queries.read_ranks()
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)


def counted(spark, docs):
    return token_count.count_tokens(docs, queries.tokenizer_path("byte_bpe_50k.json"))


def judged(spark, docs):
    labels = spark.createDataFrame([(k, k % 2) for k in range(5)], "doc_id long, label int")
    return quality.QualityModel(docs, labels).score(docs)


def page_text(spark, docs):
    return html_text.extract_main_text(docs.withColumnRenamed("text", "html"))


@pytest.mark.parametrize("operator", [encoded, counted, judged, page_text, lambda spark, docs: repeats.remove_repeats(docs)],
                         ids=["encode", "count", "quality", "page text", "repeats"])
def test_every_row_comes_back(spark, operator):
    docs = odd_documents(spark)
    out = operator(spark, docs)
    assert out.count() == docs.count() and {r.doc_id for r in out.collect()} == {1, 2, 3, 4, None}
    assert {r.meta for r in out.collect()} == {"own"}
    empty = operator(spark, odd_documents(spark, []))
    assert empty.count() == 0 and empty.columns == out.columns


def test_searches_take_odd_and_empty_tables(spark):
    docs, empty = odd_documents(spark), odd_documents(spark, [])
    assert {r.doc_id for r in simhash.near_duplicates(docs).collect()} == {1, 2, 3, 4, None}
    items = spark.createDataFrame([(1, "word " * 15), (1, None)], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.benchmark_overlaps(docs, items).collect()} == {3}
    assert decontaminate.benchmark_overlaps(empty, items).count() == decontaminate.benchmark_overlaps(docs, items.limit(0)).count() == 0
    vectors = spark.createDataFrame([(1, [1, 2]), (2, None)], "vec_id long, vector array<long>").withColumn("score", F.lit("own"))
    assert vector_search.top_inner_products(vectors, vectors, 5).count() == 0
    assert vector_search.top_inner_products(vectors, vectors.limit(0), 5).count() == 0


def test_empty_archives_and_logs(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, payload string")
    warc.write_archives(pages, str(tmp_path / "pages"))
    assert warc.read_records(spark, str(tmp_path / "pages")).count() == 0
    events = spark.createDataFrame([], "conv_id long, seq long, message long, kind string, role string, text string")
    assert chat.read_back(chat.render(chat.final_messages(events))).count() == 0


def test_quality_on_documents_it_has_not_seen(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), queries.good_labels(spark, folder)
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(3)) == 0
    scored = quality.QualityModel(docs, labels.where(~held_out)).score(docs).join(labels.where(held_out), "doc_id")
    good, bad = (scored.where(f"label = {k}").agg(F.avg(F.col("keep").cast("int"))).first()[0] for k in (1, 0))
    assert good > 0.9 and bad < 0.4


def test_pipeline_cuts_shared_passages_of_over_50_words(spark):
    long, short = (" ".join(f"{c}{k}" for k in range(n)) for c, n in (("l", 51), ("s", 50)))
    docs = spark.createDataFrame([(k, f"a{k} {long} b{k} {short} c{k}", 0) for k in range(2)] + [(2, f"{long}.", 0)], "doc_id long, text string, n_chars long")
    assert {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()} == {(k, f"a{k}  b{k} {short} c{k}") for k in range(2)}


def test_pipeline_drops_benchmark_passages_from_documents_without_id(spark, tmp_path):
    item = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"a {item}"), (None, "clean"), (1, item), (2, "clean")], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=str) == [(2, "clean"), (None, "clean")]


def test_pipeline_stages_keep_their_promises(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).checkpoint()
        assert left.columns == source.columns, name
        assert left.join(docs, "doc_id", "left_anti").isEmpty() and 0 < left.count() <= docs.count(), name
        docs = left
    assert decontaminate.benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).isEmpty()
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where("not intact").isEmpty()
    assert {r.doc_id for r in tokens.collect()} == {r.doc_id for r in docs.collect()}
