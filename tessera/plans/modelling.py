"""Model jobs: listing price models (boosted trees), document quality
classifiers, toxicity regression trees, pruning, search and evaluation.

Sources: ``listing`` for prices; ``labels`` joined to ``documents`` for the
classification and regression trees.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.operators import features as fe
from tessera.operators import models as md
from tessera.operators.forests import random_search
from tessera.operators.median_tree import fit_median_tree
from tessera.operators.spatial import knn_join, neighbour_summary
from tessera.plans.listing import cleaned_listings
from tessera.session import work_path
from tessera.sources.publish import current_path, new_version_path, publish_version, register_version
from tessera.sources.tables import read_table

DOC_FEATURES = ["n_chars", "words", "lines"]
BASE_FEATURES = ["beds", "baths", "area", "latitude", "longitude"]
NN_COLS = ["area", "beds", "baths"]
NN_FEATURES = [f"nn_{c}_{s}" for c in NN_COLS for s in ("mean", "median", "std", "min", "max")] + \
    ["nn_mean_dist", "nn_min_dist"]


# ------------------------------------------------------------- documents ----

def document_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents with length features: characters, blank-separated
    words and lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        # A missing character count is taken from the text itself.
        F.coalesce(F.col("n_chars"), F.length("text"), F.lit(0)).cast("double").alias("n_chars"),
        F.size(F.filter(F.split(text, " "), lambda w: w != "")).cast("double").alias("words"),
        F.size(F.split(text, "\n")).cast("double").alias("lines"))
    return read_table(spark, root, "labels").join(docs, "doc_id")


def _labelled(df: DataFrame, label: str) -> DataFrame:
    """Rows whose label is known; the others cannot train or score a model."""
    return df.where(F.col(label).isNotNull())


def _quality_split(spark, root):
    rows = _labelled(document_rows(spark, root), "quality")
    return fe.split_stratified(rows, "doc_id", "quality", 0.2, 42).checkpoint()


def _predict_int(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("prediction", F.col("prediction").cast("int"))


def tree_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Gini tree (depth 4, leaves of at least 30) predicting document quality;
    one row per test document."""
    rows = _quality_split(spark, root)
    model = md.fit_tree_classifier(rows.where(F.col("split") == "train"), DOC_FEATURES, "quality", 4, 30)
    return _predict_int(model, rows.where(F.col("split") == "test")).select("doc_id", "quality", "prediction")


def weighted_tree_classifier(spark: SparkSession, root: str) -> DataFrame:
    """As tree_classifier with class-0 training rows weighted 2."""
    rows = _quality_split(spark, root).withColumn(
        "w", F.when(F.col("quality") == 0, 2.0).otherwise(1.0))
    model = md.fit_tree_classifier(rows.where(F.col("split") == "train"), DOC_FEATURES, "quality", 4, 30,
                                   weight_col="w")
    return _predict_int(model, rows.where(F.col("split") == "test")).select("doc_id", "quality", "prediction")


def _selection_split(spark: SparkSession, root: str) -> DataFrame:
    """The quality split with a quarter of its training rows kept apart to choose a
    tree: ``split`` is fit, selection or test."""
    rows = _quality_split(spark, root)
    again = fe.split_stratified(rows.where("split = 'train'"), "doc_id", "quality", 0.25, 42)
    return (again.withColumn("split", F.when(F.col("split") == "test", "selection").otherwise("fit"))
            .unionByName(rows.where("split = 'test'")).checkpoint())


def _pruned_trees(spark: SparkSession, root: str, alphas: Sequence[float] | None, max_depth: int, min_leaf: int) -> DataFrame:
    rows = _selection_split(spark, root)
    fit, selection, test = (rows.where(F.col("split") == name) for name in ("fit", "selection", "test"))
    models = work_path(spark, root, "models")
    model = md.fit_tree_classifier(fit, DOC_FEATURES, "quality", max_depth, min_leaf)
    nodes = md.tree_nodes(model, new_version_path(models, "quality_tree"))
    report, chosen = md.choose_pruning(nodes, DOC_FEATURES, "quality", fit, selection, test, alphas)
    publish_version(chosen, models, "pruned_quality_tree")
    return report


def alpha_pruned_tree(spark: SparkSession, root: str, alphas: Sequence[float] = (0.0, 0.00206486, 1.0)) -> DataFrame:
    """Prune the quality tree at each alpha, choose one on rows that neither grew nor
    test the tree, and save it as a node table."""
    return _pruned_trees(spark, root, alphas, 4, 30)


def pruning_sweep(spark: SparkSession, root: str, max_depth: int = 8, min_leaf: int = 5) -> DataFrame:
    """As :func:`alpha_pruned_tree`, for every alpha at which a larger quality tree changes."""
    return _pruned_trees(spark, root, None, max_depth, min_leaf)


def tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """Leaves of the quality tree: conditions, training rows, class counts and
    prediction."""
    rows = _quality_split(spark, root)
    model = md.fit_tree_classifier(rows.where(F.col("split") == "train"), DOC_FEATURES, "quality", 4, 30)
    nodes = md.tree_nodes(model, new_version_path(work_path(spark, root, "models"), "quality_tree_rules"))
    children = {n.left for n in nodes.values()} | {n.right for n in nodes.values()}
    root_id = next(i for i in nodes if i not in children)
    return spark.createDataFrame(
        [(int(a), b, float(c), d, float(e)) for a, b, c, d, e in md.tree_rules(nodes, DOC_FEATURES, root_id)],
        "leaf_id int, conditions string, rows double, class_counts array<double>, prediction double")


def _doc_predictions(spark, root):
    """Labels with the rule 'at least 1000 characters by the recorded count'
    (a missing count predicts 0)."""
    docs = read_table(spark, root, "documents").select("doc_id", "n_chars")
    return (read_table(spark, root, "labels").join(docs, "doc_id")
            .withColumn("predicted", F.when(F.col("n_chars") >= 1000, 1).otherwise(0)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and accuracy of the rule 'at least 1000 characters
    means good quality'."""
    return ev.confusion_matrix(_doc_predictions(spark, root), "quality", "predicted")


def misclassification_cost(spark: SparkSession, root: str) -> DataFrame:
    return ev.misclassification_cost(_doc_predictions(spark, root), "quality", "predicted", 2.0, 1.0)


def _toxicity_split(spark, root):
    rows = _labelled(document_rows(spark, root), "toxic")
    return fe.split_train_test(rows, "doc_id", 0.3, 42).checkpoint()


def tree_regressors(spark: SparkSession, root: str) -> DataFrame:
    """Squared-error and absolute-error trees of depth 3 and 4 predicting the
    toxicity flag; r2 and mae per model and split."""
    rows = _toxicity_split(spark, root)
    train = rows.where(F.col("split") == "train")
    min_leaf = max(1, math.floor(0.03 * train.count()))
    parts = []
    for depth in (3, 4):
        sq = md.fit_tree_regressor(train, DOC_FEATURES, "toxic", depth, min_leaf)
        parts.append(sq.transform(rows).select("split", "toxic", "prediction",
                                               F.lit(f"squared_depth{depth}").alias("model")))
        ab = fit_median_tree(train, DOC_FEATURES, "toxic", depth, min_leaf)
        parts.append(ab.predict(rows).select("split", "toxic", "prediction",
                                             F.lit(f"absolute_depth{depth}").alias("model")))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    m = ev.regression_metrics_centered(preds, "toxic", "prediction", ["model", "split"])
    return m.select("model", "split", "r2", "mae")


def model_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Stability and score of the four regression trees."""
    rows = {(r["model"], r["split"]): r["r2"] for r in tree_regressors(spark, root).collect()}
    out = []
    for model in sorted({m for m, _ in rows}):
        tr, te = rows.get((model, "train")), rows.get((model, "test"))
        stab = ev.stability(tr, te)
        out.append((model, stab, ev.scorecard(tr, int(model[-1]), stab)))
    return spark.createDataFrame(out, "model string, stability double, score double")


def forest_random_search(spark: SparkSession, root: str, n_iter: int = 30, folds: int = 5) -> DataFrame:
    """Random search of forest settings for the toxicity share, ranked by
    five-fold cross-validated MSE."""
    rows = _labelled(document_rows(spark, root), "toxic").select(
        *DOC_FEATURES, F.col("toxic").cast("double").alias("toxic"))
    return random_search(rows.checkpoint(), DOC_FEATURES, "toxic", n_iter=n_iter, folds=folds)


# -------------------------------------------------------------- listings ----

def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the fixed predictor 60 * area * (1 + 0.01 beds) against the
    cleaned listing price, in original and log units."""
    df, _ = cleaned_listings(spark, root)
    p = F.lit(60.0) * F.col("area") * (1 + 0.01 * F.col("beds"))
    both = df.select(F.lit("original").alias("units"), F.col("unformattedPrice").alias("y"), p.alias("p")).unionByName(
        df.select(F.lit("log").alias("units"), F.log1p("unformattedPrice").alias("y"), F.log1p(p).alias("p")))
    return ev.regression_metrics_centered(both, "y", "p", ["units"]).select("units", "mse", "rmse", "mae", "mape", "r2")


def overfit_report(spark: SparkSession, root: str) -> DataFrame:
    df, _ = cleaned_listings(spark, root)
    split = fe.split_train_test(read_table(spark, root, "listing").select("row_id"), "row_id", 0.2, 42)
    p = F.lit(60.0) * F.col("area") * (1 + 0.01 * F.col("beds"))
    j = df.join(split, "row_id").select("split", F.col("unformattedPrice").alias("y"), p.alias("p"))
    m = {r["split"]: r.asDict() for r in ev.regression_metrics_centered(j, "y", "p", ["split"]).collect()}
    rep = ev.overfit_report(m["train"], m["test"])
    return spark.createDataFrame([rep], "r2_gap double, rmse_ratio double, mae_ratio double, mape_gap double, "
                                        "r2_ok boolean, rmse_ok boolean, mae_ok boolean, mape_ok boolean, passed boolean")


def _price_inputs(spark, root):
    """Listing rows prepared for the price model with every learned value
    (area medians, caps, state levels) fitted on training rows only."""
    raw = read_table(spark, root, "listing")
    split = fe.split_train_test(raw.select("row_id"), "row_id", 0.2, 42)
    pre = raw.where(F.col("addressStreet").isNotNull() & F.col("addressCity").isNotNull()
                    & F.col("addressState").isNotNull() & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull() & (F.col("baths") < 10) & (F.col("beds") < 10))
    pre = fe.fill_constant(pre, {"variableDataType": "undisclosed", "badgeInfo": "undisclosed",
                                 "pgapt": "Undisclosed"}).join(split, "row_id")
    medians = fe.group_medians(pre.where(F.col("split") == "train"), "area", ["beds", "baths"])
    imputed = fe.impute_from(pre, "area", ["beds", "baths"], medians).where(F.col("area").isNotNull())
    kept = imputed.drop(*fe.LISTING_DROPPED)
    # Equal listings are one row before the split is attached, so none is in both parts.
    deduped = fe.drop_duplicate_keep_first(kept.drop("split"), "row_id").join(split, "row_id")
    base = deduped.where((F.col("unformattedPrice") != 0) & (F.col("unformattedPrice") > 15000)).checkpoint()
    train = base.where(F.col("split") == "train")
    caps = fe.ListingCleaning(fe.cap_value(train, "unformattedPrice"), fe.cap_value(train, "area"))
    levels = [r[0] for r in train.select("addressState").distinct().orderBy("addressState").collect()]
    state = {"price_cap": caps.price_cap, "area_cap": caps.area_cap, "levels": levels}
    return caps.apply_caps(base), medians, state


def state_columns(levels: list[str]) -> list[str]:
    return [f"state_{lv}" for lv in levels]


def model_features(df: DataFrame, levels: list[str]) -> tuple[DataFrame, list[str]]:
    out = fe.one_hot(fe.property_features(df), "addressState", prefix="state_", levels=levels)
    return out, BASE_FEATURES + fe.PROPERTY_FEATURES + state_columns(levels)


def _fit_price(spark, root, name, with_neighbours, max_iter, depth):
    data, medians, state = _price_inputs(spark, root)
    if with_neighbours:
        train_pts = data.where(F.col("split") == "train")
        pairs = knn_join(data, train_pts, k=10, exclude_self=True)
        data = data.join(neighbour_summary(pairs, train_pts, NN_COLS), "row_id", "left")
    feats_df, feats = model_features(data, state["levels"])
    if with_neighbours:
        feats = feats + NN_FEATURES
    feats_df = feats_df.withColumn("label", F.log1p("unformattedPrice")).checkpoint()
    model = md.fit_boosted_regressor(feats_df.where(F.col("split") == "train"), feats, "label",
                                     max_iter=max_iter, max_depth=depth, step_size=0.05, subsampling_rate=0.8,
                                     exclusive=state_columns(state["levels"]))
    models = work_path(spark, root, "models")
    path = new_version_path(models, name)
    model.write().save(path + "/model")
    medians.write.parquet(path + "/area_medians")
    spark.createDataFrame([(json.dumps(state),)], "state string").write.json(path + "/state")
    register_version(spark, models, name, path, 0)
    scored = model.transform(feats_df).withColumn("pred_price", F.expm1("prediction"))
    m = ev.regression_metrics_centered(scored, "unformattedPrice", "pred_price", ["split"])
    return m.select("split", "rows", "rmse", "mae", "mape", "r2")


def listing_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit 500 boosted trees of depth 4 on log price, save the model and its
    fitted state, and report metrics per split in price units."""
    return _fit_price(spark, root, "listing_price", False, 500, 4)


def spatial_price_model(spark: SparkSession, root: str) -> DataFrame:
    """As listing_price_model with neighbour features from training listings
    (300 trees of depth 3)."""
    return _fit_price(spark, root, "spatial_price", True, 300, 3)


class ModelNotFitted(FileNotFoundError):
    """No saved price model exists."""


def predict_with_saved(spark: SparkSession, root: str, listings: DataFrame, name: str = "listing_price") -> DataFrame:
    """Rebuild features with the saved training state and predict prices."""
    models = work_path(spark, root, "models")
    try:
        path = current_path(spark, models, name)
    except FileNotFoundError as err:
        raise ModelNotFitted(f"no fitted price model {name} under {models}") from err
    model = PipelineModel.load(path + "/model")
    state = json.loads(spark.read.json(path + "/state").first()["state"])
    req = fe.require_columns(listings, fe.LISTING_REQUIRED, fe.LISTING_OPTIONAL + ["addressState"])
    rows = req.where(F.col("beds").isNotNull() & F.col("baths").isNotNull() & F.col("area").isNotNull()
                     & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rows = fe.apply_cap(rows, "area", state["area_cap"])
    if "addressState" not in rows.columns:
        rows = rows.withColumn("addressState", F.lit(None).cast("string"))
    feats_df, _ = model_features(rows, state["levels"])
    return model.transform(feats_df).select("row_id", F.expm1("prediction").alias("predicted_price"))


def predict_price(spark: SparkSession, root: str) -> DataFrame:
    """Apply the price model that :func:`listing_price_model` saved for these
    sources to the listings; raises ModelNotFitted when there is none."""
    return predict_with_saved(spark, root, read_table(spark, root, "listing"))


def impute_iterative(spark: SparkSession, root: str, max_iter: int = 20, num_trees: int = 100) -> DataFrame:
    """Impute missing numeric listing values by rounds of random-forest
    predictions (see :func:`tessera.operators.imputation.impute_iterative`)."""
    from tessera.operators.imputation import impute_iterative as run
    cols = ["unformattedPrice", "beds", "baths", "area", "latitude", "longitude"]
    df = read_table(spark, root, "listing").select("row_id", *cols)
    return run(df, "row_id", cols, max_iter=max_iter, num_trees=num_trees)


# Reference SQL (DuckDB dialect).

DOC_ROWS_CTE = """
docs AS (
  SELECT l.doc_id, l.quality, l.toxic, CAST(d.n_chars AS DOUBLE) AS n_chars,
         CASE WHEN d.n_chars >= 1000 THEN 1 ELSE 0 END AS predicted
  FROM labels l JOIN documents d USING (doc_id)
)
"""

CONFUSION_MATRIX_SQL = "WITH " + DOC_ROWS_CTE + """,
grid AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p)),
c AS (SELECT quality AS actual, predicted, count(*) AS n FROM docs GROUP BY ALL)
SELECT g.actual, g.predicted, coalesce(c.n, 0) AS count,
  (SELECT avg(CASE WHEN quality = predicted THEN 1.0 ELSE 0.0 END) FROM docs) AS accuracy
FROM grid g LEFT JOIN c USING (actual, predicted)
"""

MISCLASSIFICATION_COST_SQL = "WITH " + DOC_ROWS_CTE + """,
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE quality = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE quality = 1 AND predicted = 0) AS fn,
             count(*) FILTER (WHERE quality = 0) AS neg, count(*) FILTER (WHERE quality = 1) AS pos FROM docs)
SELECT n, fp, fn, (2.0 * fp + fn) / n AS loss, (2.0 * neg + pos) / n AS worst,
  ((2.0 * neg + pos) / n - (2.0 * fp + fn) / n) / ((2.0 * neg + pos) / n) AS score FROM s
"""
