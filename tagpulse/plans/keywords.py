"""What trending hashtags are about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.functions import text as T
from tagpulse.plans import common
from tagpulse.plans.trends import top_n_hashtags
from tagpulse.plans.common import CLEANED_CTE
from tagpulse.session import checkpointed


def trend_keywords(spark: SparkSession, base_dir: str, n: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` words that most set the texts of each of the ``n`` top hashtags apart from all others.

    Words are ranked by the log-likelihood ratio of their use with and without the
    hashtag. Equal texts count once; mentions and links are not words.
    """
    # The result of a top-n report: n short strings.
    top = [r["hashtag"] for r in top_n_hashtags(spark, base_dir, n).collect()]
    texts = common.cleaned(spark, base_dir, keep=()).distinct()
    every = F.array(F.lit(""))
    words = F.filter(T.word_tokens(T.tokenize("text")), lambda w: ~(w.startswith("@") | w.startswith("http")))
    tags = F.array_intersect(T.extract_hashtags("text"), F.array(*map(F.lit, top)).cast("array<string>"))
    # The empty hashtag and the empty word stand for all texts, so one aggregation gives all totals.
    pairs = texts.select(F.explode(F.concat(tags, every)).alias("hashtag"), F.array_distinct(F.concat(words, every)).alias("words"))
    counts = checkpointed(pairs.select("hashtag", F.explode("words").alias("word")).groupBy("hashtag", "word").agg(F.count(F.lit(1)).alias("texts")))
    total = counts.where("hashtag = '' AND word = ''").select(F.col("texts").alias("total"))
    of_tag = counts.where("hashtag <> '' AND word = ''").select("hashtag", F.col("texts").alias("tagged")).join(F.broadcast(total))
    of_word = counts.where("hashtag = '' AND word <> ''").select("word", F.col("texts").alias("worded"))
    both = counts.where("hashtag <> '' AND word <> ''").join(F.broadcast(of_tag), "hashtag").join(of_word, "word")

    exact = lambda name: F.col(name).cast("decimal(19, 0)")
    candidates = both.where(exact("texts") * exact("total") > exact("tagged") * exact("worded"))
    o, tagged, worded, total = (F.col(c).cast("double") for c in ("texts", "tagged", "worded", "total"))
    cells = [
        (o, tagged * worded), (tagged - o, tagged * (total - worded)),
        (worded - o, (total - tagged) * worded), (total - tagged - worded + o, (total - tagged) * (total - worded)),
    ]
    score = 2 * sum((F.when(seen > 0, seen * F.log(seen * total / product)).otherwise(0.0) for seen, product in cells), F.lit(0.0))
    best = Window.partitionBy("hashtag").orderBy(F.desc("score"), "word")
    ranked = candidates.select("hashtag", "word", "texts", score.alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("hashtag", "rank", "word", "texts", "score")


TREND_KEYWORDS_SQL = "WITH" + CLEANED_CTE + r""",
uses AS (SELECT unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag FROM cleaned),
top AS (SELECT hashtag FROM uses GROUP BY hashtag ORDER BY count(*) DESC, hashtag LIMIT 20),
texts AS (SELECT row_number() OVER () AS id, text FROM (SELECT DISTINCT text FROM cleaned)),
tagged AS (
  SELECT DISTINCT id, hashtag
  FROM (SELECT id, unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag FROM texts)
  WHERE hashtag IN (SELECT hashtag FROM top)
),
worded AS (
  SELECT DISTINCT id, word FROM (SELECT id, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]')) AS word FROM texts)
  WHERE word <> '' AND NOT regexp_matches(word, '^(#+[A-Za-z0-9_-]|@|http)')
),
cells AS (
  SELECT hashtag, word, count(*) AS a, any_value(t) AS t, any_value(w) AS w, (SELECT count(*) FROM texts) AS n
  FROM tagged JOIN worded USING (id)
  JOIN (SELECT hashtag, count(*) AS t FROM tagged GROUP BY hashtag) USING (hashtag)
  JOIN (SELECT word, count(*) AS w FROM worded GROUP BY word) USING (word)
  GROUP BY hashtag, word
),
scored AS (
  SELECT hashtag, word, a AS texts, 2 * (
      a * ln(a * n / (t * w))
    + CASE WHEN t > a THEN (t - a) * ln((t - a) * n / (t * (n - w))) ELSE 0 END
    + CASE WHEN w > a THEN (w - a) * ln((w - a) * n / ((n - t) * w)) ELSE 0 END
    + CASE WHEN n - t - w + a > 0 THEN (n - t - w + a) * ln((n - t - w + a) * n / ((n - t) * (n - w))) ELSE 0 END) AS score
  FROM cells WHERE a * n > t * w
)
SELECT hashtag, CAST(place AS INTEGER) AS rank, word, texts, score
FROM (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY round(score, 9) DESC, word) AS place FROM scored) WHERE place <= 10
"""
