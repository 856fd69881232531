"""Results of jobs that have no reference SQL, recomputed from their source tables."""
from tessera.plans import rental, vectors


def test_stage_copies_hold_every_source_row(spark, sf0001):
    report = {r.table_name: r for r in rental.stage_source_copy(spark, sf0001).collect()}
    assert set(report) == set(rental.SOURCES)
    for name, row in report.items():
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet").count()
        assert (row.source_rows, row.staged_rows, row.matched) == (rows, rows, True)


def test_cluster_sizes_cover_all_vectors(spark, sf0001):
    sizes = vectors.cluster_sizes(spark, sf0001).collect()
    total = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding is not null").count()
    assert sum(r.rows for r in sizes) == total and abs(sum(r.share for r in sizes) - 1) < 1e-9


def test_fused_collections_keep_six_best_of_both_lists(spark, sf0001):
    lists = vectors.fusion_search(spark, sf0001).where("mode in ('plain', 'mmr')")
    want = {}
    for r in lists.collect():
        want.setdefault(r.question_id, {}).setdefault(r.chunk_id, []).append(1 / (60 + r.fused_rank))
    got = vectors.fuse_collections(spark, sf0001).orderBy("question_id", "fused_rank").collect()
    for question, chunks in want.items():
        best = sorted((round(sum(parts), 12) for parts in chunks.values()), reverse=True)[:6]
        mine = [r for r in got if r.question_id == question]
        assert [round(r.score, 11) for r in mine] == [round(s, 11) for s in best]
        assert [r.fused_rank for r in mine] == list(range(1, len(best) + 1))
