"""DataFrame operators grouped by domain:

relational   numbering, latest-version selection, top-k, counts, set operations
warehouse    star-schema dimensions and facts for the sales and rental warehouses
profiling    data-quality checks and column statistics
features     cleaning, imputation, encoding, binning, scaling and splits
spatial      exact k-nearest-neighbour join on the sphere
evaluation   regression and classification metrics
models       tree models, boosting, pruning and search
clustering   k-means variants, silhouette, principal components, similar items
retrieval    pages, chunks, embeddings, vector search, rank fusion, answer flow
"""
