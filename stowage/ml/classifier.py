"""A binary text classifier using logistic regression on hashed term frequencies."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowage.errors import EmptyTrainingSet
from stowage.session import repartition_if_small

NUM_FEATURES = 2**18
L2_PENALTY = 0.001
MAX_ITERATIONS = 10

# Spark's Tokenizer lowercases using the system locale and emits empty tokens for repeated spaces.
_TOKENIZE_SQL = (
    r"SELECT *, regexp_extract_all(lower(text), r'(?U)\S+', 0) AS tokens FROM __THIS__"
)


def train(training_df: DataFrame, model_path: str) -> None:
    """Fit on non-null ``text`` and a ``label`` of 0 or 1, and save the model to a new directory.

    The saved pipeline includes the text preprocessing stages.
    """
    if training_df.isEmpty():
        raise EmptyTrainingSet("There are no examples to train on")
    stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        LogisticRegression(
            regParam=L2_PENALTY, maxIter=MAX_ITERATIONS, family="binomial"
        ),
    ]
    Pipeline(stages=stages).fit(
        repartition_if_small(training_df.select("text", "label"))
    ).save(model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``probability`` of label 1 and its ``prediction`` to ``df``."""
    model = PipelineModel.load(model_path)
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.transform(repartition_if_small(df)).select(
        *df.columns, probability
    )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("double"))


def area_under_roc(scored_df: DataFrame) -> float:
    """Compute the ROC AUC of ``probability`` against ``label``; a random ranking scores 0.5."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        scored_df
    )
