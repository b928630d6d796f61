"""Return propensity: the chance that a customer orders again within N days
of a cutoff, learned from their RFM features at the cutoff.

Features are those of the RFM segmentation as of the cutoff (recency,
frequency, log spend and the three scores).  The label is whether a
delivered order follows within the horizon.  Customers are split into
training and held-out sets by a hash of their id, so the split is repeatable
and independent of partitioning.  Spark ML's logistic regression fits the
model with distributed gradient aggregation; every scored customer gets a
probability.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.hashing import uniform_from_key
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, delivered_orders
from cohortlens.session import materialize

FEATURES = ("recency_days", "frequency", "log_monetary", "r_score", "f_score", "m_score")


def labelled_features(segments: DataFrame, purchases: DataFrame, cutoff, horizon: int,
                      status: str = DELIVERED) -> DataFrame:
    """Scored customers at ``cutoff`` with features and a 0/1 ``label``."""
    cutoff_col = F.lit(cutoff).cast("date")
    nxt = (delivered_orders(purchases, status)
           .select("customer_id", F.to_date(PURCHASE_TS).alias("d"))
           .filter((F.col("d") > cutoff_col) & (F.col("d") <= F.date_add(cutoff_col, horizon)))
           .groupBy("customer_id").agg(F.lit(1.0).alias("label")))
    return (segments.join(nxt, "customer_id", "left")
            .select("customer_id", "rfm_segment", "recency_days", "frequency", "monetary",
                    "r_score", "f_score", "m_score",
                    F.log1p(F.coalesce(F.col("monetary"), F.lit(0)).cast("double")).alias("log_monetary"),
                    F.coalesce(F.col("label"), F.lit(0.0)).alias("label")))


def fit_and_score(data: DataFrame, holdout_share: float = 0.2, seed: int = 11,
                  reg_param: float = 0.01) -> tuple[DataFrame, float]:
    """Fit on the training customers; return every customer with
    ``return_probability`` and ``is_holdout``, and the held-out AUC."""
    data = materialize(data.withColumn("is_holdout", uniform_from_key("customer_id", seed) < F.lit(holdout_share)),
                       "propensity-features")
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="raw",
                                handleInvalid="keep").transform(data)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(assembled.filter(~F.col("is_holdout")))
    prepared = scaler.transform(assembled)
    train = prepared.filter(~F.col("is_holdout"))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=50).fit(train)
    scored = model.transform(prepared)
    holdout = scored.filter(F.col("is_holdout"))
    auc = float("nan")
    if holdout.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(holdout)
    out = scored.select("customer_id", "rfm_segment", "recency_days", "frequency", "monetary",
                        F.col("label").cast("int").alias("returned"),
                        vector_to_array("probability")[1].alias("return_probability"),
                        "is_holdout")
    return out, auc
