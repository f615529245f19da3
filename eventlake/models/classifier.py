"""Logistic regression for the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit

from eventlake.scratch import materialize

DECIMALS = 6


def with_probability(
    df: DataFrame, train_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Train on ``train_df`` and add the predicted ``probability`` that ``label`` is true to ``df``.

    If either class is missing from the training data, feature weights cannot be fitted, so every
    row gets the Laplace-smoothed positive rate.
    """
    train_df = materialize(
        train_df.select(*features, col(label).cast("double").alias("label"))
    )
    count, positives = train_df.agg(F.count("*"), count_if(col("label") == 1)).first()
    if positives in (0, count):
        return df.withColumn("probability", lit((positives + 1) / (count + 2)))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-5)
    model = regression.fit(assembler.transform(train_df))
    # Avoid model.transform: it serializes the training summary, including the session, for every
    # task. That fails in any session that has used an Observation.
    weights = zip(features, model.coefficients.toArray().tolist())
    terms = (col(name).cast("double") * weight for name, weight in weights)
    log_odds = sum(terms, lit(model.intercept))
    # Round because the last digits depend on task completion order.
    return df.withColumn("probability", F.round(1 / (1 + exp(-log_odds)), DECIMALS))
