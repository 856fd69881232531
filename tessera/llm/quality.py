"""Document quality by co-training on two views: what a text says, and what is known about it.

One classifier reads the text, the other the metadata.  In each round, each labels
the unlabelled documents it is sure of for the other to learn from.  In the end, both
scores are calibrated together on documents that neither has learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.session import ensure_checkpoint_dir

STYLE = ("letters", "capitals", "distinct", "word_size", "word_count")
VIEWS = ("text", "meta")


@dataclass
class Settings:
    """`labelled` bounds the labelled documents that classifiers learn from, `lessons` those that one classifier
    labels for the other in a round.  These are drawn from all documents that it is sure of."""

    labelled: int = 20_000
    lessons: int = 10_000
    rounds: int = 2
    vocabulary: int = 1_000
    least_documents: int = 5
    sure: float = 0.97
    threshold: float = 0.5


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def _described(docs: DataFrame, id_col: str, text_col: str, metadata: tuple[str, ...], whole: bool = False) -> DataFrame:
    """Id, words, measures of style and metadata of each document; with `whole`, its columns as ``row`` too."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    row = [F.struct(*(F.col(c) for c in docs.columns)).alias("row")] if whole else []
    rows = docs.select(F.col(id_col).alias("id"), *row, text.alias("text"), _words(text).alias("words"),
                       *(F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(f"meta_{c}") for c in metadata))
    size = F.greatest(F.length("text"), F.lit(1))
    tokens = F.greatest(F.size("words"), F.lit(1))
    return rows.select(
        "id", *(["row"] if whole else []), "words", *(f"meta_{c}" for c in metadata), F.floor(2 * F.log2(size)).cast("string").alias("meta_size"),
        (F.regexp_count("text", F.lit(r"\p{L}")) / size).alias("letters"), (F.regexp_count("text", F.lit(r"\p{Lu}")) / size).alias("capitals"),
        (F.size(F.array_distinct("words")) / tokens).alias("distinct"), F.least(size / tokens, F.lit(50)).alias("word_size"),
        F.log1p(tokens).alias("word_count"))


def _telling_words(labelled: DataFrame, settings: Settings) -> list[str]:
    """Words whose presence says most about the label, by the deviation from independence."""
    total, good = labelled.agg(F.count("*"), F.sum("label")).first()
    share = good / total
    counts = (labelled.select("label", F.explode(F.array_distinct("words")).alias("word")).where("word <> ''")
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("good")).where(F.col("n") >= settings.least_documents))
    score = F.abs(F.col("good") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    return [row.word for row in counts.orderBy(score.desc(), "word").limit(settings.vocabulary).collect()]


class QualityModel:
    """Two classifiers and the calibration that joins them; without labels of both classes, everything is kept."""

    def __init__(self, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label",
                 metadata: tuple[str, ...] = ("lang", "source"), settings: Settings | None = None):
        self.id_col, self.text_col, self.metadata = id_col, text_col, metadata
        self.settings = settings = settings or Settings()
        self.calibration: LogisticRegressionModel | None = None
        ensure_checkpoint_dir(docs.sparkSession)
        known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("id is not null and label is not null")
                 .groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(settings.labelled))
        # The limit above bounds what is broadcast.
        known = F.broadcast(known.checkpoint())
        part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5))
        labelled = _described(docs, id_col, text_col, metadata).join(known, "id").withColumn("part", part).checkpoint()
        if labelled.where("part > 0").agg(F.count_distinct("label")).first()[0] < 2 or labelled.where("part = 0").agg(F.count_distinct("label")).first()[0] < 2:
            return
        vocabulary = _telling_words(labelled.where("part > 0"), settings) or ["the"]
        self.vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "words", "presence")
        self.vectorizer.setBinary(True)
        pool = self._vectors(_described(docs, id_col, text_col, metadata).join(known, "id", "left_anti")).select("id", *VIEWS)
        self._learn(self._vectors(labelled).select("id", "label", "part", *VIEWS).coalesce(4).checkpoint(), written(pool))

    def _vectors(self, described: DataFrame) -> DataFrame:
        rows = VectorAssembler(inputCols=["presence", *STYLE], outputCol="text").transform(self.vectorizer.transform(described))
        meta = [f"meta_{c}" for c in (*self.metadata, "size")]
        return FeatureHasher(inputCols=meta, outputCol="meta", numFeatures=1 << 10).transform(rows)

    def _learn(self, rows: DataFrame, pool: DataFrame) -> None:
        rows = rows.persist()
        held_out, own = rows.where("part = 0"), rows.where("part > 0")
        lessons = {view: own for view in VIEWS}
        for turn in range(self.settings.rounds + 1):
            self.models = {view: LogisticRegression(featuresCol=view, rawPredictionCol=f"{view}_raw", probabilityCol=f"{view}_p", predictionCol=f"{view}_y",
                                                    regParam=0.002, maxIter=25).fit(lessons[view]) for view in VIEWS}
            if turn == self.settings.rounds:
                break
            for view, other in (VIEWS, VIEWS[::-1]):
                sure = self._calibrated(held_out, (view,)).transform(self._judged(pool, (view,)))
                sure = sure.withColumn("chance", vector_to_array("probability")[1])
                sure = sure.where((F.col("chance") >= self.settings.sure) | (F.col("chance") <= 1 - self.settings.sure))
                taught = sure.select(F.round("chance").alias("label"), other).orderBy(F.xxhash64("id", F.lit(turn)), "id").limit(self.settings.lessons)
                lessons[other] = own.select("label", other).unionByName(taught).checkpoint()
        self.calibration = self._calibrated(held_out, VIEWS)
        rows.unpersist()

    def _judged(self, rows: DataFrame, views: tuple[str, ...] = VIEWS) -> DataFrame:
        """Add the views' scores, and a vector of them."""
        for view in views:
            rows = self.models[view].transform(rows).withColumn(f"{view}_score", vector_to_array(f"{view}_raw")[1])
        return VectorAssembler(inputCols=[f"{view}_score" for view in views], outputCol="scores").transform(rows)

    def _calibrated(self, held_out: DataFrame, views: tuple[str, ...]) -> LogisticRegressionModel:
        return LogisticRegression(featuresCol="scores", regParam=0.001, maxIter=25).fit(self._judged(held_out, views).select("label", "scores"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add (or replace) ``score``, the chance that a document is good, ``keep``, and both views' own scores.

        Every document gets a row.  Null texts count as empty, null metadata as a value of its own.
        """
        added = ("score", "keep", "text_score", "meta_score")
        docs = docs.drop(*added)
        if self.calibration is None:
            missing = F.lit(None).cast("double")
            return docs.select("*", *((F.lit(True) if c == "keep" else missing).alias(c) for c in added))
        rows = self._judged(self._vectors(_described(docs, self.id_col, self.text_col, self.metadata, whole=True)))
        chance = vector_to_array("probability")[1]
        return (self.calibration.transform(rows.select("row", "scores", "text_score", "meta_score"))
                .select("row.*", chance.alias("score"), (chance >= self.settings.threshold).alias("keep"), "text_score", "meta_score"))
