"""Review rating classifier: scores every review body for a positive rating.

Labels come from the parsed star rating (4-5 positive, 1-3 negative, anything
else unlabelled). Reviews whose ``_id`` ends in hex digit 0 or 1 are held out
from training and used to measure the area under the ROC curve. The model is
a Spark ML pipeline: word tokens (the same word rule as the word counts),
hashed term frequencies, IDF weights and logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.columns import parsed_rating
from storeline.plans.reviews import WORD_PATTERN


@dataclass
class ScoredReviews:
    scores: DataFrame
    held_out_auc: float
    model: PipelineModel


def labelled_reviews(product_reviews: DataFrame) -> DataFrame:
    """(_id, body, label, held_out) for every review with a body."""
    rating = parsed_rating("rating")
    return (product_reviews.where(F.col("body").isNotNull())
            .select("_id", "body",
                    F.when(rating >= 4, 1.0).when(rating.isNotNull(), 0.0).alias("label"),
                    F.lower(F.substring("_id", -1, 1)).isin("0", "1").alias("held_out")))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="body", outputCol="words", pattern=WORD_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_and_score(product_reviews: DataFrame, model_path: str | None = None) -> ScoredReviews:
    data = labelled_reviews(product_reviews)
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model = _pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data).select(
        "_id", "label", "held_out", vector_to_array("probability")[1].alias("p_positive"))
    test = scored.where(F.col("held_out") & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="label",
                                        metricName="areaUnderROC").evaluate(test)
    return ScoredReviews(scored.select("_id", "p_positive"), auc, model)
