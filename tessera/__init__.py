"""tessera: warehouse loading, data profiling, feature engineering, models and
batch retrieval written as Spark DataFrame jobs.

Subpackages:
    sources    reading source tables, stage copies, versioned publishing, vector collections
    functions  column expressions (dates, addresses, distances, similarity, text)
    operators  DataFrame -> DataFrame operators grouped by domain
    plans      end-to-end jobs over a folder of source tables, one function per job
    streaming  Structured Streaming versions of the rental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
