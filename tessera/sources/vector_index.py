"""An index kept beside a vector collection, so that searches read only some of it.

The index holds the collection's ids and unit vectors in one folder a list (see
:mod:`tessera.operators.vector_lists`).  The first rows settle the centres, and later ones join the
list of the nearest centre.  Each append first records how far its vectors reach and then
writes them: a run that stops in between leaves bounds too wide, never too narrow.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.vector_lists import LIST_ROWS, deal_out, fit_centres, known_lists, search_lists, summarise, unit_vectors
from tessera.sources.collections import append_to_collection


def _folder(store: str, name: str) -> str:
    return f"{store}/_index/{name}"


def _centres(spark: SparkSession, store: str, name: str) -> np.ndarray | None:
    try:
        rows = spark.read.parquet(f"{_folder(store, name)}/centres").orderBy("list").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":  # nothing has been indexed yet
            raise
        return None
    return np.array([row.centre for row in rows])


def append_indexed(rows: DataFrame, store: str, name: str, id_col: str = "chunk_id", vec_col: str = "embedding", list_rows: int = LIST_ROWS) -> None:
    """Append rows to a collection and to its index.  All appends of an indexed collection have to come this way."""
    spark, folder = rows.sparkSession, _folder(store, name)
    rows = rows.checkpoint()
    vectors = unit_vectors(rows, id_col, vec_col).checkpoint()
    if not vectors.isEmpty():
        centres = _centres(spark, store, name)
        if centres is None:
            centres = fit_centres(vectors, list_rows)
            spark.createDataFrame([(i, centre) for i, centre in enumerate(centres.tolist())], "list int, centre array<double>").coalesce(1).write.parquet(f"{folder}/centres")
        listed = deal_out(vectors, centres).checkpoint()
        summarise(listed).coalesce(1).write.mode("append").parquet(f"{folder}/reach")
        listed.select("list", "id", "vector").repartition("list", F.pmod("id", F.lit(8))).write.mode("append").partitionBy("list").parquet(f"{folder}/vectors")
    append_to_collection(rows, store, name)


def search_collection(queries: DataFrame, store: str, name: str, k: int = 5, id_col: str = "query_id", vec_col: str = "embedding") -> tuple[DataFrame, float]:
    """Exact `k` most similar rows of an indexed collection for each query, and the share of pairs compared.

    Returns ``qid, rank, cid, similarity`` as :func:`tessera.operators.retrieval.vector_top_k` does.
    """
    spark, folder = queries.sparkSession, _folder(store, name)
    centres = _centres(spark, store, name)
    if centres is None:
        raise FileNotFoundError(f"collection {name} under {store} has no index")
    lists = known_lists(centres, spark.read.parquet(f"{folder}/reach"))
    return search_lists(unit_vectors(queries, id_col, vec_col), spark.read.parquet(f"{folder}/vectors"), lists, k)
