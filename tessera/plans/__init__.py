"""End-to-end jobs.  Each job takes a SparkSession and the folder holding the
source tables (one ``<name>.parquet`` per table) and returns a DataFrame;
jobs whose purpose is to persist tables write them below the shared root
(see :mod:`tessera.session`) before returning.

sales      sales warehouse: fact, dimensions, summaries, reports
rental     film-rental warehouse: staging, dimensions, fact, checks
listing    property listings: cleaning, profiling, features, neighbours
modelling  price models, tree classifiers and regressors, evaluation
vectors    clustering and vector search over embeddings
documents  page loading, cleaning and chunking of documents
assistant  question flow over conversations: routing, rewrites, grading, verdicts
"""
