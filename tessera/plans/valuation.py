"""Values for newly scraped listings, from a model of earlier ones and their neighbours.

Source: ``unit_listing`` (a scrape of apartments with the columns of ``listing``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as fe
from tessera.operators import models as md
from tessera.operators.spatial import knn_join, neighbour_summary
from tessera.plans.modelling import NN_COLS, NN_FEATURES, ModelNotFitted, model_features, state_columns
from tessera.session import work_path
from tessera.sources.publish import current_path, new_version_path, register_version
from tessera.sources.tables import read_table

NEIGHBOURS = 10


@dataclass
class SpatialPriceModel:
    """A price model with everything that new listings need: fills, cap, levels and possible neighbours."""

    trees: PipelineModel
    known: DataFrame
    medians: DataFrame
    area_cap: float | None
    levels: list[str]

    @classmethod
    def fit(cls, listings: DataFrame, max_iter: int = 300, max_depth: int = 3) -> SpatialPriceModel:
        """Clean raw listings and fit boosted trees on log price.  Every cleaned row may be a neighbour of the others."""
        medians = fe.group_medians(fe.usable_listings(listings), "area", ["beds", "baths"]).checkpoint()
        rows, caps = fe.clean_listings(listings)
        rows = rows.checkpoint()
        levels = [r[0] for r in rows.select("addressState").distinct().orderBy("addressState").collect()]
        model = cls(None, rows.select("row_id", "latitude", "longitude", *NN_COLS), medians, caps.area_cap, levels)
        described, names = model._described(rows, model._neighbours(rows))
        described = described.withColumn("label", F.log1p("unformattedPrice")).checkpoint()
        model.trees = md.fit_boosted_regressor(described, names, "label", max_iter=max_iter, max_depth=max_depth, step_size=0.05, subsampling_rate=0.8,
                                               exclusive=state_columns(levels))
        return model

    def _neighbours(self, rows: DataFrame) -> DataFrame:
        return knn_join(rows, self.known, k=NEIGHBOURS).checkpoint()

    def _described(self, rows: DataFrame, pairs: DataFrame) -> tuple[DataFrame, list[str]]:
        described, names = model_features(rows.join(neighbour_summary(pairs, self.known, NN_COLS), "row_id", "left"), self.levels)
        return described, names + NN_FEATURES

    def save(self, path: str) -> None:
        """Write the model below a folder that doesn't exist yet."""
        self.trees.write().save(f"{path}/model")
        self.known.write.parquet(f"{path}/known")
        self.medians.write.parquet(f"{path}/area_medians")
        state = json.dumps({"area_cap": self.area_cap, "levels": self.levels})
        self.known.sparkSession.createDataFrame([(state,)], "state string").write.json(f"{path}/state")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpatialPriceModel:
        state = json.loads(spark.read.json(f"{path}/state").first()["state"])
        return cls(PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/known"), spark.read.parquet(f"{path}/area_medians"), **state)

    def value(self, listings: DataFrame) -> DataFrame:
        """Value raw listings whose street, place and rooms are known, with up to nine beds and baths.

        A missing area is filled with the median of earlier listings with the same rooms; listings
        without one have no value.  Returns ``row_id``, the ``area`` used, the ``comparables`` (the nearest
        earlier listings, nearest first) and ``predicted_price``.  The asking price plays no part.
        """
        rows = listings.where(F.col("addressStreet").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                              & (F.col("beds") < 10) & (F.col("baths") < 10))
        rows = fe.impute_from(rows, "area", ["beds", "baths"], self.medians).where(F.col("area").isNotNull())
        rows = fe.apply_cap(rows, "area", self.area_cap).select("row_id", "beds", "baths", "area", "latitude", "longitude", "addressState").checkpoint()
        pairs = self._neighbours(rows)
        nearest = pairs.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("rank", "neighbour_id"))).alias("near"))
        valued = self.trees.transform(self._described(rows, pairs)[0])
        return valued.join(nearest, "row_id", "left").select(
            "row_id", "area", F.transform("near", lambda n: n["neighbour_id"]).alias("comparables"), F.expm1("prediction").alias("predicted_price"))


def _models(spark: SparkSession, root: str) -> str:
    return work_path(spark, root, "models")


def fit_unit_model(spark: SparkSession, root: str, before: str) -> None:
    """Fit a model on the apartments scraped before a time, and save it as the current one."""
    model = SpatialPriceModel.fit(read_table(spark, root, "unit_listing").where(F.col("scraped_at") < F.lit(before).cast("timestamp_ntz")))
    path = new_version_path(_models(spark, root), "unit_price")
    model.save(path)
    register_version(spark, _models(spark, root), "unit_price", path, model.known.count())


def value_units(spark: SparkSession, root: str, since: str) -> DataFrame:
    """Value the apartments scraped since a time with the saved model; raises ModelNotFitted when there is none."""
    try:
        path = current_path(spark, _models(spark, root), "unit_price")
    except FileNotFoundError as err:
        raise ModelNotFitted(f"no fitted model of apartment prices under {_models(spark, root)}") from err
    new = read_table(spark, root, "unit_listing").where(F.col("scraped_at") >= F.lit(since).cast("timestamp_ntz"))
    return SpatialPriceModel.load(spark, path).value(new)


def new_listing_valuation(spark: SparkSession, root: str, cutoff: str = "2025-10-01 00:00:00") -> DataFrame:
    """Train on the apartments scraped before `cutoff`, then value later ones with the saved model."""
    fit_unit_model(spark, root, cutoff)
    return value_units(spark, root, cutoff)
