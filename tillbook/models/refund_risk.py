"""Predict the probability of a refund within 60 days from features available at order time."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    make_dt_interval,
    try_divide,
    when,
)

from tillbook.functions.money import floor_at_zero
from tillbook.operators.versions import current_orders
from tillbook.sources.store import Snapshot, StoredTable
from tillbook.sources.workspace import materialize

REFUND_WINDOW_DAYS = 60

_CATEGORICAL_COLUMNS = (
    "shipping_country_code",
    "payment_currency",
    "source_name",
    "first_gateway",
)
_NUMERIC_COLUMNS = ("line_count", "units", "subtotal")
_FEATURES = (
    *_CATEGORICAL_COLUMNS,
    "is_exchange",
    *(f"log_{name}" for name in _NUMERIC_COLUMNS),
)


def build_examples(documents: DataFrame) -> DataFrame:
    """Build features for each current order with a timestamp, labelled by whether it was `refunded` in the window."""
    fields = ["order_at", "order_month", "replaces_order_id", "refund_times"]
    orders = current_orders(
        documents, *_CATEGORICAL_COLUMNS, *_NUMERIC_COLUMNS, *fields
    ).filter("order_at is not null")
    deadline = col("order_at") + make_dt_interval(lit(REFUND_WINDOW_DAYS))
    refunded = array_min("refund_times") <= deadline
    return orders.select(
        "order_id",
        "order_month",
        when(refunded, 1).otherwise(0).alias("refunded"),
        *_CATEGORICAL_COLUMNS,
        isnotnull("replaces_order_id").cast("double").alias("is_exchange"),
        *(
            F.round(log1p(floor_at_zero(col(name))), 1).alias(f"log_{name}")
            for name in _NUMERIC_COLUMNS
        ),
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the training examples.

    Duplicate examples are aggregated into weighted rows, so iterations don't scan every order. Features
    are hashed, so no vocabulary is collected and unseen values contribute nothing. One placeholder row
    with null features is added per class, which keeps the fit defined for any training set.
    """
    placeholders = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("refunded")
    )
    weighted_examples = (
        examples.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*_FEATURES, "refunded")
        .count()
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=2**13
    )
    regression = LogisticRegression(
        labelCol="refunded", weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def score(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Predict each example's `risk`, rounded to mask floating-point noise from summation order in training."""
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(orders).select(
        "order_id", "order_month", "refunded", risk.alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the refund rate, mean risk, Brier score and ROC AUC for each month.

    Risk is binned to three decimal places for the AUC, so each window partition has at most 1,001 rows.
    """
    risk_bins = predictions.groupBy(
        "order_month", F.round("risk", 3).alias("band")
    ).agg(
        count("*").alias("orders"),
        F.sum("refunded").cast("double").alias("refunded"),
        F.sum("risk").alias("risk"),
        F.sum(F.pow(col("risk") - col("refunded"), 2)).alias("squared_error"),
    )
    positives = col("refunded")
    negatives = col("orders") - col("refunded")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("order_month").orderBy("band"))
        - negatives / 2
    )
    order_count = F.sum("orders")
    return (
        risk_bins.withColumn("pairs_in_order", positives * negatives_below)
        .groupBy("order_month")
        .agg(
            order_count.alias("orders"),
            (F.sum(positives) / order_count).alias("refunded_share"),
            (F.sum("risk") / order_count).alias("mean_risk"),
            (F.sum("squared_error") / order_count).alias("brier_score"),
            try_divide(
                F.sum("pairs_in_order"), F.sum(positives) * F.sum(negatives)
            ).alias("area_under_roc"),
        )
    )


class RiskModelStore:
    """Stores trained models, with the latest model's monthly evaluation metrics in the `quality` table.

    Each model is saved next to its metrics and published with them, so readers never load a partial write.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.quality = StoredTable(spark, location)

    def train_and_score(self, documents: DataFrame, months: Sequence[str]) -> DataFrame:
        """Train on the orders before `months`, save the model, and score the orders in `months`."""
        examples = materialize(
            build_examples(documents).filter(col("order_month") <= max(months))
        )
        model = train(examples.filter(col("order_month") < min(months)))
        predictions = score(model, examples.filter(col("order_month").isin(*months)))
        draft = self.quality.draft(quality(predictions))
        model.save(self._model_path(draft))
        self.quality.publish(draft)
        return predictions

    def latest(self) -> PipelineModel:
        """Load the most recently published model."""
        if not self.quality.exists():
            raise FileNotFoundError(f"no model was trained at {self.quality.location}")
        return PipelineModel.load(self._model_path(self.quality.release()))

    def score_new(self, documents: DataFrame) -> DataFrame:
        """Score order documents with the latest model."""
        return score(self.latest(), build_examples(documents))

    def _model_path(self, snapshot: Snapshot) -> str:
        (metrics_path,) = self.quality.paths(release=snapshot)
        return f"{metrics_path}-model"
