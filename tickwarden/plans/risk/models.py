"""Risk models: a fraud classifier trained on reviewed accounts, and unsupervised daily anomaly detection."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators.ordered import OrderedFrame
from tickwarden.plans.risk.accounts import current_accounts
from tickwarden.plans.risk.profiles import daily_profiles
from tickwarden.plans.risk.scores import read_user_activity, user_totals
from tickwarden.sources.feeds import USER_ACCOUNTS
from tickwarden.workspace import materialize, new_scratch_path

# Hold out one in every N labeled users to evaluate the fraud model.
TEST_SPLIT_MODULUS = 4
# Keeps the covariance matrix invertible when features are constant or collinear.
COVARIANCE_RIDGE = 1e-3


def fraud_features(account_changes: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each current account with its label, data split and a `log_` feature per `user_totals` metric."""
    users = current_accounts(account_changes).selectExpr(
        "user_id",
        f"""CASE WHEN (fraud_label IN (0, 1)) IS NOT TRUE THEN 'unlabeled'
                 WHEN user_id % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS data_split""",
        "if(fraud_label IN (0, 1), fraud_label, NULL) AS fraud_label",
    )
    return users.join(totals, "user_id", "left").selectExpr(
        *users.columns, *map(_log_transform, totals.columns[1:])
    )


def _log_transform(figure: str) -> str:
    """Build a SQL expression that log-scales a column, since activity spans orders of magnitude.

    Rounding removes floating-point differences caused by summation order.
    """
    return f"round(log1p(least(nvl({figure}, 0), 1e300)), 9) AS log_{figure}"


def fit_fraud_model(
    features: DataFrame, target: str, regularization: float = 0.02
) -> DataFrame:
    """Fit on the `train` split of `fraud_features` and return every user's `fraud_probability`.

    Writes `features`, `model` and `quality` (test set metrics) under the new directory `target`.
    """
    features = materialize(features, f"{target}/features")
    train_df = features.filter("data_split = 'train'")
    if train_df.isEmpty():
        scored = features.withColumn("fraud_probability", F.lit(0.5))
    else:
        feature_cols = [
            col_name for col_name in features.columns if col_name.startswith("log_")
        ]
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LogisticRegression(
                labelCol="fraud_label", regParam=regularization, tol=1e-5
            ),
        ]
        Pipeline(stages=stages).fit(train_df).save(f"{target}/model")
        scored = score_fraud(features, f"{target}/model")
    scored = scored.select("user_id", "data_split", "fraud_label", "fraud_probability")
    _evaluate_model(scored.filter("data_split = 'test'")).write.json(
        f"{target}/quality"
    )
    return scored


def score_fraud(features: DataFrame, model_path: str) -> DataFrame:
    """Add `fraud_probability` to the output of `fraud_features` using a saved model."""
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select(
        *features.columns,
        F.round(vector_to_array("probability")[1], 9).alias("fraud_probability"),
    )


def _evaluate_model(test_df: DataFrame) -> DataFrame:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol="fraud_label"
    )
    return test_df.selectExpr(
        "count(*) AS users",
        "count_if(fraud_label = 1) AS frauds",
        "avg(pow(fraud_probability - fraud_label, 2)) AS brier_score",
        f"if(min(fraud_label) < max(fraud_label), double('{evaluator.evaluate(test_df)}'), NULL) AS area_under_roc",
    )


def rank_anomalous_days(profiles: DataFrame) -> DataFrame:
    """Rank the rows of `daily_profiles` by descending anomaly score.

    `anomaly_score` is the Mahalanobis distance of the log-scaled features, using their mean and covariance
    over all user-days. This also detects unusual combinations, such as a withdrawal without a login.
    `main_signal` names the top contributing feature, to give the analyst a place to start.
    """
    metric_cols = profiles.drop("user_id", "event_day").columns
    feature_cols = [f"log_{metric}" for metric in metric_cols]
    features = materialize(
        profiles.selectExpr("user_id", "event_day", *map(_log_transform, metric_cols))
    )
    mean, covariance = _mean_and_covariance(features, feature_cols)

    # ZCA whitening (the symmetric inverse square root) keeps each component aligned with its original feature.
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance + COVARIANCE_RIDGE * np.eye(len(feature_cols))
    )
    whitening_matrix = eigenvectors / np.sqrt(eigenvalues) @ eigenvectors.T
    contribution_exprs = [
        f"pow({' + '.join(f'{weight}D * {name}' for weight, name in zip(row, feature_cols))} - ({row @ mean}D), 2)"
        for row in whitening_matrix
    ]
    scored = features.withColumn(
        "parts", F.expr(f"array({', '.join(contribution_exprs)})")
    ).select(
        "user_id",
        "event_day",
        F.expr(
            "round(sqrt(aggregate(parts, 0D, (sum, part) -> sum + part)), 6) AS anomaly_score"
        ),
        F.element_at(
            F.lit(metric_cols), F.expr("int(array_position(parts, array_max(parts)))")
        ).alias("main_signal"),
    )
    return (
        OrderedFrame.of(scored, [], [F.desc("anomaly_score"), "user_id", "event_day"])
        .numbered("anomaly_rank")
        .rows
    )


def _mean_and_covariance(
    df: DataFrame, columns: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and covariance matrix of `columns` in a single aggregation."""
    by_feature = df.select(
        *columns, F.posexplode(F.array(*columns)).alias("figure", "value")
    ).groupBy("figure")
    moments = by_feature.agg(
        F.avg("value"), *(F.covar_pop("value", col_name) for col_name in columns)
    ).collect()
    moment_matrix = (
        np.array(sorted(moments))
        if moments
        else np.zeros((len(columns), len(columns) + 2))
    )
    return moment_matrix[:, 1], moment_matrix[:, 2:]


def train_user_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manually reviewed accounts and return every account's fraud probability."""
    features = fraud_features(
        USER_ACCOUNTS.read(spark, data_dir),
        user_totals(*read_user_activity(spark, data_dir)),
    )
    return fit_fraud_model(features, new_scratch_path(spark, "fraud_model"))


def user_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every user-day by anomaly score."""
    return rank_anomalous_days(daily_profiles(*read_user_activity(spark, data_dir)))
