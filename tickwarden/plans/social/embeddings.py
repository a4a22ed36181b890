"""Post embeddings: retention, similarity search and topic clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.values import null_to_empty
from tickwarden.operators.clustering import kmeans
from tickwarden.operators.neighbors import nearest_neighbors
from tickwarden.operators.projection import with_columns_once
from tickwarden.operators.selection import top_n_per_key
from tickwarden.sinks.layout import by_month
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import SOCIAL_POSTS
from tickwarden.workspace import materialize, new_scratch_path

DIMENSIONS = 16
HAS_VALID_EMBEDDING = f"""(size(embedding) = {DIMENSIONS} AND forall(embedding, x -> abs(x) < float('inf'))
    AND exists(embedding, x -> x != 0)) IS TRUE"""
POSTS_LAYOUT = by_month("timestamp(event_day)", "token_symbol", "event_day")
VECTORS_LAYOUT = by_month("timestamp(event_day)", "vector_id")


def unit_vectors(posts: DataFrame) -> DataFrame:
    """Return the `id` and L2-normalized `vector` of each post with a valid embedding."""
    embeddings = (
        posts.filter(HAS_VALID_EMBEDDING).select("post_id", "embedding").distinct()
    )
    norm = F.expr("sqrt(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x))")
    with_norm = with_columns_once(embeddings, length=norm)
    return with_norm.selectExpr(
        "post_id AS id", "transform(embedding, x -> x / length) AS vector"
    )


def split_embeddings(
    posts: DataFrame, target: str, top_n_per_day: int = 3
) -> DataFrame:
    """Write `target/posts` without vectors, and `target/vectors` for each token's top posts of the day.

    Vectors are much larger than the rest of a post, and few are ever read. Returns the two tables joined.
    """
    spark = posts.sparkSession
    dated_posts = posts.select(
        "post_id",
        null_to_empty("token_symbol"),
        F.to_date("event_time").alias("event_day"),
        F.expr(HAS_VALID_EMBEDDING).alias("has_vector"),
        F.expr("nvl(engagement, 0) AS engagement"),
        "embedding",
    )
    candidates = dated_posts.filter("has_vector").dropDuplicates(["post_id"])
    top_posts = top_n_per_key(
        candidates,
        ["token_symbol", "event_day"],
        [F.desc("engagement"), "post_id"],
        top_n_per_day,
        "place",
    )
    vectors_table = Table(spark, f"{target}/vectors", VECTORS_LAYOUT)
    vectors_table.replace(
        top_posts.selectExpr("post_id AS vector_id", "event_day", "embedding")
    )

    post_metadata = dated_posts.drop("engagement", "embedding").distinct()
    posts_table = Table(spark, f"{target}/posts", POSTS_LAYOUT)
    posts_table.replace(
        post_metadata.join(
            vectors_table.read().select("vector_id"),
            F.expr("post_id = vector_id"),
            "left",
        )
    )
    joined = posts_table.read().join(
        vectors_table.read().drop("event_day"), "vector_id", "left"
    )
    return joined.selectExpr(
        *post_metadata.columns, "vector_id", "coalesce(embedding, array()) AS embedding"
    )


def post_neighbors(
    posts: DataFrame, num_neighbors: int = 5, **search_options
) -> DataFrame:
    """Find the most similar other posts for each embedded post. `search_options` are passed to `nearest_neighbors`."""
    neighbors = nearest_neighbors(unit_vectors(posts), num_neighbors, **search_options)
    return neighbors.selectExpr(
        "id AS post_id",
        "rank AS neighbor_rank",
        "neighbor AS neighbor_id",
        "similarity",
    )


def fit_topics(posts: DataFrame, centroids_path: str, num_topics: int = 8) -> DataFrame:
    """Cluster the embedded posts with k-means, save the centroids, and return each post's topic and distance."""
    clustered, cluster_means = kmeans(materialize(unit_vectors(posts)), num_topics)
    centroids = F.lit(cluster_means.tolist()).cast("array<array<double>>")
    posts.sparkSession.tvf.posexplode(centroids).toDF(
        "topic_no", "centre"
    ).write.parquet(centroids_path)
    return clustered.withColumn("centre", F.get(centroids, "cluster")).selectExpr(
        "id AS post_id",
        "cluster AS topic_no",
        f"{_euclidean_distance('centre')} AS distance",
    )


def assign_topics(posts: DataFrame, centroids_path: str) -> DataFrame:
    """Assign new posts to the nearest topic centroid saved by `fit_topics`."""
    topics = posts.sparkSession.read.parquet(centroids_path).agg(
        F.expr("collect_list(struct(topic_no, centre))")
    )
    nearest = f"array_min(transform(topics, topic -> struct({_euclidean_distance('topic.centre')} AS distance, topic.topic_no)))"
    assigned = (
        unit_vectors(posts)
        .withColumn("topics", topics.scalar())
        .withColumn("nearest", F.expr(nearest))
    )
    return assigned.selectExpr("id AS post_id", "nearest.topic_no", "nearest.distance")


def _euclidean_distance(centroid: str) -> str:
    return f"sqrt(aggregate(zip_with(vector, {centroid}, (x, y) -> (x - y) * (x - y)), 0D, (sum, x) -> sum + x))"


def split_post_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts, keeping vectors only for the top three by engagement per token and day."""
    return split_embeddings(
        SOCIAL_POSTS.read(spark, data_dir), new_scratch_path(spark, "embeddings")
    )


def similar_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each post's five nearest neighbors by embedding, to help detect coordinated narratives."""
    return post_neighbors(SOCIAL_POSTS.read(spark, data_dir))


def cluster_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embedded posts into eight topics."""
    return fit_topics(
        SOCIAL_POSTS.read(spark, data_dir), new_scratch_path(spark, "topic_centres")
    )
