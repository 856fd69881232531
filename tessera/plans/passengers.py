"""Survival on a ship's passenger list, from raw rows to a saved tree.

Source: ``passenger``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import extract_title
from tessera.operators import evaluation as ev
from tessera.operators import features as fe
from tessera.operators import models as md
from tessera.session import work_path
from tessera.sources.publish import new_version_path, publish_version
from tessera.sources.tables import read_table

CATEGORIES = ["title", "embarked", "sex"]
FEATURES = ["pclass", *(f"{c}_rate" for c in CATEGORIES), "age", "fare", "family_size", "alone"]
#: Rarer titles are merged.
MIN_TITLE_ROWS = 10
#: Price of taking a victim for a survivor; the opposite error costs 1.
FALSE_SURVIVOR_COST = 2.0


def clean_passengers(rows: DataFrame) -> DataFrame:
    """Passengers with fare, port, title and age, and their family size.

    Missing ages become the mean age of the same class and title; NaN counts as missing."""
    rows = rows.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("age", "fare")}).dropna(subset=["fare", "embarked"])
    rows = fe.household_features(rows).withColumn("title", extract_title("name"))
    common = rows.groupBy("title").count().where(F.col("count") >= MIN_TITLE_ROWS).select("title", F.lit(True).alias("_common"))
    rows = rows.join(common, "title", "left").withColumn("title", F.when(F.col("title").isNotNull(), F.when(F.col("_common"), F.col("title")).otherwise("other")))
    return fe.impute_group_mean(rows.drop("_common"), "age", ["pclass", "title"]).dropna(subset=["age", "title"])


def with_survival_rates(rows: DataFrame, train: DataFrame, categories: Sequence[str] = CATEGORIES) -> tuple[DataFrame, DataFrame]:
    """Add the training rows' survival rate of each category as ``<column>_rate``.

    For two classes, splits over categories in this order hold the best split there is, and a
    column stays one feature however many levels it has.  Levels unknown to the training rows
    get rate -1.  Also returns the table of rates."""
    rates = None
    for c in categories:
        level = train.groupBy(c).agg(F.avg("survived").alias(f"{c}_rate"))
        rows = rows.join(level, c, "left").fillna(-1.0, [f"{c}_rate"])
        level = level.select(F.lit(c).alias("column_name"), F.col(c).alias("level"), F.col(f"{c}_rate").alias("rate"))
        rates = level if rates is None else rates.unionByName(level)
    return rows, rates


def passenger_survival_model(spark: SparkSession, root: str, alpha: float = 0.00206486) -> DataFrame:
    """Clean the passenger list and fit a cost-sensitive tree, pruned at ``alpha``, to who survived.

    Publishes the tree as a node table with its category rates, and the test rows' confusion
    matrix and misclassification cost.  Returns every remaining passenger with a prediction."""
    rows = fe.split_stratified(clean_passengers(read_table(spark, root, "passenger")), "passenger_id", "survived", 0.2, 42).checkpoint()
    rows, rates = with_survival_rates(rows, rows.where("split = 'train'"))
    rows = rows.withColumn("_weight", F.when(F.col("survived") == 0, FALSE_SURVIVOR_COST).otherwise(1.0)).checkpoint()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")

    models = work_path(spark, root, "models")
    model = md.fit_tree_classifier(train, FEATURES, "survived", 4, 30, weight_col="_weight")
    nodes = md.tree_nodes(model, new_version_path(models, "survival_tree_grown"))
    _, tree = md.choose_pruning(nodes, FEATURES, "survived", train, train, test, [alpha])
    top, pruned = md.pruned_at(nodes, alpha)
    rows = rows.withColumn("prediction", md.tree_expression(nodes, FEATURES, pruned, top).cast("int"))

    test = rows.where("split = 'test'")
    for name, table in (("survival_tree", tree), ("survival_category_rates", rates),
                        ("survival_confusion_matrix", ev.confusion_matrix(test, "survived", "prediction")),
                        ("survival_cost", ev.misclassification_cost(test, "survived", "prediction", FALSE_SURVIVOR_COST, 1.0))):
        publish_version(table, models, name)
    return rows.select("passenger_id", "title", "family_size", "alone", "age", "split", "survived", "prediction")
