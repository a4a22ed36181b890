"""A lightweight local sentiment classifier trained on existing labels from the external model."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import null_to_empty
from tickwarden.plans.social.labels import LABEL_CODES, normalize_label
from tickwarden.sources.feeds import SOCIAL_POSTS
from tickwarden.workspace import new_scratch_path

# One in this many labelled posts is held out as the test set.
TEST_SPLIT_MODULUS = 5
WORD_BUCKETS = 1 << 15
# Matches a sequence of letters that is not a `$TOKEN` tag or an `@handle`.
WORD_PATTERN = r"(?<![$@\p{L}\p{M}])[\p{L}\p{M}]+"


def labelled_texts(posts: DataFrame) -> DataFrame:
    """Return deduplicated posts with their `text`, `known_label` (if any) and `data_split`."""
    texts = posts.select(
        "post_id", normalize_label().alias("known_label"), null_to_empty("text")
    ).distinct()
    split_expr = f"nvl2(known_label, if(post_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train'), 'unlabeled')"
    return texts.withColumn("data_split", F.expr(split_expr))


def fit_sentiment_classifier(posts: DataFrame, target: str) -> DataFrame:
    """Train naive Bayes on the words of the `train` posts and return a prediction for every post.

    Writes the `model` and its test set `quality` report under `target`, which must be a new directory.
    Naive Bayes trains in a single pass, and feature hashing keeps the model size fixed.
    """
    texts = labelled_texts(posts)
    train_df = texts.filter("data_split = 'train'")
    label_indexer = StringIndexer(
        inputCol="known_label", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if label_indexer.labels:
        stages = [
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=WORD_PATTERN, gaps=False
            ),
            HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
            NaiveBayes(),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_label",
                labels=label_indexer.labels,
            ),
        ]
        Pipeline(stages=stages).fit(label_indexer.transform(train_df)).save(
            f"{target}/model"
        )
        predictions = predict_sentiment(texts, f"{target}/model")
    else:
        predictions = texts.withColumns(
            {"predicted_label": F.lit("NEU"), "confidence": F.lit(1 / len(LABEL_CODES))}
        )
    predictions = predictions.select(
        "post_id", "data_split", "known_label", "predicted_label", "confidence"
    )
    _evaluate_model(predictions.filter("data_split = 'test'")).write.json(
        f"{target}/quality"
    )
    return predictions


def predict_sentiment(texts: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_label` and `confidence` using a saved model. `text` must be non-null."""
    predictions = PipelineModel.load(model_path).transform(texts)
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return predictions.select(*texts.columns, "predicted_label", confidence)


def _evaluate_model(predictions: DataFrame) -> DataFrame:
    confusion_matrix = predictions.groupBy("known_label", "predicted_label").count()
    return confusion_matrix.selectExpr(
        "sum(if(known_label = predicted_label, count, 0)) / sum(count) AS accuracy",
        "sort_array(collect_list(struct(known_label, predicted_label, count AS posts))) AS confusion",
    )


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled posts and predict the sentiment of every post."""
    return fit_sentiment_classifier(
        SOCIAL_POSTS.read(spark, data_dir), new_scratch_path(spark, "sentiment_model")
    )
