"""A learned polarity classifier: label posts without a lexicon pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import scored
from ..functions.scoring import polarity
from ..functions.text import WHITESPACE_RUN, tokens

LABELS = ["negative", "neutral", "positive"]
#: Words that have a feature of their own, and features that all other words share by their hash. Each step of the
#: training sends a few vectors of this length to the driver, so the length must not grow with the posts.
OWN_FEATURES, SHARED_FEATURES = 1 << 13, 1 << 11


def polarity_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts labelled by the sign of their lexicon score."""
    return scored(spark, data_dir, ()).select("post_id", "text", polarity("score").alias("label"))


def telling_words(train: DataFrame, n: int) -> list[str]:
    """The n words whose posts differ most from all posts in how often they have each label (chi-square statistic)."""
    posts = dict(train.groupBy("label").count().collect())
    words = train.select("label", F.explode(F.array_distinct(tokens("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("label") == x).alias(x) for x in posts))
    evidence = F.lit(0.0)
    for label, count in posts.items():
        expected = F.col("n") * (count / sum(posts.values()))
        evidence += (F.col(label) - expected) ** 2 / expected
    return [r.word for r in counts.orderBy(evidence.desc(), "word").select("word").limit(n).collect()]


def train_polarity_model(train: DataFrame):
    """Fit whitespace tokens (case kept, as the lexicon matches them) -> counts -> multinomial logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import (CountVectorizerModel, HashingTF, IndexToString, RegexTokenizer, StopWordsRemover,
                                    StringIndexer, VectorAssembler)

    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc")
    words = telling_words(train, OWN_FEATURES)
    stages = [
        indexer,
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WHITESPACE_RUN, toLowercase=False, minTokenLength=1),
        CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="own", minTF=1.0),
        StopWordsRemover(inputCol="tokens", outputCol="other_tokens", stopWords=words, caseSensitive=True),
        HashingTF(inputCol="other_tokens", outputCol="shared", numFeatures=SHARED_FEATURES),
        VectorAssembler(inputCols=["own", "shared"], outputCol="features"),
        # Raw counts, not standardised: standardising would inflate rare tokens.
        LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial", aggregationDepth=3,
                           maxIter=150, regParam=0.001, elasticNetParam=0.0, standardization=False),
    ]
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[0].labelsArray[0]
    return model, IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels))


def polarity_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on posts whose id is not a multiple of 10, predict the others.

    Returns (post_id, label, predicted) for the held-out posts. The fitted
    pipeline is saved (to model_path, or a fresh folder under the shared work
    root) so it can label new posts later.
    """
    from ..session import new_work_dir

    data = polarity_training_set(spark, data_dir)
    held_out = F.pmod(F.col("post_id"), F.lit(10)) == 0
    model, to_label = train_polarity_model(data.where(~held_out))
    model.write().save(model_path or new_work_dir(spark, "polarity_model"))
    predicted = to_label.transform(model.transform(data.where(held_out)))
    return predicted.select("post_id", "label", "predicted")


def predict_polarity(spark: SparkSession, model_path: str, posts: DataFrame) -> DataFrame:
    """Label new posts (post_id, text) with a saved polarity model: adds `predicted`."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import IndexToString

    model = PipelineModel.load(model_path)
    labels = list(model.stages[0].labelsArray[0])
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = to_label.transform(model.transform(posts.withColumn("label", F.lit(labels[0]))))
    return scored.select(*posts.columns, "predicted")
