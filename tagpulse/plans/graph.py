"""Co-occurrence jobs: pair counts, clusters, centrality and learned topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import graph as G
from tagpulse.operators import tag_sets
from tagpulse.operators.communities import communities
from tagpulse.plans import common
from tagpulse.plans.common import CLEANED_CTE
from tagpulse.session import checkpointed


def hashtag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unordered pair of different hashtags: cleaned tweets that use both."""
    c = common.cleaned(spark, base_dir, keep=())
    return G.cooccurrence(c.select(T.extract_hashtags("text").alias("tags")))


HASHTAG_COOCCURRENCE_SQL = "WITH" + CLEANED_CTE + r""",
tags AS (
  SELECT row_number() OVER () AS row_id,
         list_distinct(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS t
  FROM cleaned
),
occ AS (SELECT row_id, unnest(t) AS tag FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweets
FROM occ a JOIN occ b ON a.row_id = b.row_id AND a.tag < b.tag
GROUP BY 1, 2
"""


def frequent_hashtag_sets(spark: SparkSession, base_dir: str, min_tweets: int = 5) -> DataFrame:
    """Whole sets of hashtags that at least ``min_tweets`` cleaned tweets use together, such as those of a campaign."""
    c = common.cleaned(spark, base_dir, keep=())
    return tag_sets.frequent_sets(c.select(T.extract_hashtags("text").alias("tags")), min_tweets)


def hashtag_cooccurrence_components(spark: SparkSession, base_dir: str, m: int = 2) -> DataFrame:
    """Hashtags grouped into components linked by pairs used together in at least ``m`` tweets."""
    from tagpulse.plans.trends import trending_topics

    nodes = trending_topics(spark, base_dir).select(F.col("hashtag").alias("node"))
    pairs = hashtag_cooccurrence(spark, base_dir).where(F.col("tweets") >= m)
    comp = G.connected_components(nodes, G.undirected(pairs))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("hashtag"), "component", "size")


def hashtag_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags in communities that are used together more than chance would have it.

    A community is named after its smallest hashtag. The modularity reached is logged.
    """
    found, _ = communities(hashtag_cooccurrence(spark, base_dir))
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "community").select(F.col("node").alias("hashtag"), "community", "size")


def hashtag_cooccurrence_pagerank(spark: SparkSession, base_dir: str, damping: float = 0.85,
                                  tol: float = 1e-12) -> DataFrame:
    """PageRank of hashtags in the co-occurrence graph weighted by shared tweets."""
    pairs = hashtag_cooccurrence(spark, base_dir)
    edges = G.undirected(pairs, "tag_a", "tag_b", "tweets").withColumnRenamed("tweets", "w")
    return G.pagerank(edges, damping=damping, tol=tol).select(F.col("node").alias("hashtag"), "rank")


def hashtag_topic_clusters(spark: SparkSession, base_dir: str, topics: int = 20, rank: int = 16,
                           seed: int = 7) -> DataFrame:
    """Hashtags clustered into topics from embeddings learned on the co-occurrence matrix.

    Embeddings are the item factors of implicit-feedback ALS fitted to the
    symmetric pair counts; k-means then groups the factors. Both are
    distributed Spark ML estimators. Hashtags get dense integer ids through
    ``zipWithIndex``, which numbers rows per partition without gathering them.
    Only hashtags that share a tweet with another one have an embedding.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.recommendation import ALS

    pairs = hashtag_cooccurrence(spark, base_dir)
    edges = G.undirected(pairs, "tag_a", "tag_b", "tweets")
    tags = edges.select(F.col("src").alias("hashtag")).distinct()
    ids = checkpointed(spark.createDataFrame(
        tags.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1]))), "hashtag string, id int"
    ))
    m = (
        edges.join(ids.withColumnRenamed("hashtag", "src").withColumnRenamed("id", "u"), "src")
        .join(ids.withColumnRenamed("hashtag", "dst").withColumnRenamed("id", "i"), "dst")
        .select("u", "i", F.col("tweets").cast("float").alias("r"))
    )
    als = ALS(rank=rank, implicitPrefs=True, userCol="u", itemCol="i", ratingCol="r", seed=seed,
              maxIter=10, regParam=0.05, alpha=1.0, nonnegative=False)
    factors = als.fit(m).itemFactors.select(F.col("id"), array_to_vector("features").alias("features"))
    k = max(1, topics)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic").fit(factors)
    clustered = km.transform(factors).select("id", F.col("topic").cast("int"))
    return clustered.join(ids, "id").select("hashtag", "topic")
