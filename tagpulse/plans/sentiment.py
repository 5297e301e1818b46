"""Word-list jobs: loading and checking the lists, scoring tweets and hashtags.

Sentiment keys on the whole tag token (``#sol!`` stays ``#sol!``), unlike
counting. Scoring a tweet is a per-row projection (see
``tagpulse.operators.sentiment``), so the only shuffle of a sentiment job is
the final aggregation per hashtag token, with partial sums before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagpulse.functions import text as T
from tagpulse.operators import hashtags as H
from tagpulse.operators import sentiment as S
from tagpulse.plans import common
from tagpulse.plans.common import CLEANED_CTE, TOKENS_CTE, WORDS_CTE
from tagpulse.session import checkpointed
from tagpulse.sinks.text import write_tsv
from tagpulse.sources import tables
from tagpulse.sources.word_lists import NEGATIVE_ES, POSITIVE_ES, word_of


def load_word_lists(spark: SparkSession, base_dir: str, positive_file: str = POSITIVE_ES,
                    negative_file: str = NEGATIVE_ES) -> DataFrame:
    """One row per distinct word: word, weight (+1 positive, -1 negative; positive wins)."""
    return common.word_table(spark, base_dir, positive_file, negative_file)


LOAD_WORD_LISTS_SQL = "WITH" + WORDS_CTE + "\nSELECT word, weight FROM words"


def validate_word_lists(spark: SparkSession, base_dir: str, positive_file: str = POSITIVE_ES,
                        negative_file: str = NEGATIVE_ES) -> DataFrame:
    """Suspicious word-list lines: list_file, line_no, issue."""
    lines = tables.word_lines(spark, base_dir).withColumn("word", word_of("value"))
    partner = F.when(F.col("list_file") == positive_file, F.lit(negative_file)).when(
        F.col("list_file") == negative_file, F.lit(positive_file)
    )
    other = (
        lines.select(F.col("list_file").alias("partner"), F.col("word"))
        .distinct()
        .withColumn("in_other", F.lit(True))
    )
    with_partner = (
        lines.withColumn("partner", partner)
        .join(other, ["partner", "word"], "left")
        .select("list_file", "line_no", "word", F.coalesce("in_other", F.lit(False)).alias("in_both"))
    )
    first_line = F.min("line_no").over(Window.partitionBy("list_file", "word"))
    w = F.col("word")
    issues = F.array_compact(
        F.array(
            F.when(w == "", F.lit("empty")),
            F.when(F.col("line_no") > F.col("_first"), F.lit("duplicate")),
            F.when(F.col("in_both"), F.lit("in_both")),
            F.when(w.rlike("^[ \\t]|[ \\t]\\z"), F.lit("outer_space")),
            F.when(w.rlike("[^\\x00-\\x7F]"), F.lit("non_ascii")),
            F.when(w.startswith(";"), F.lit("comment")),
        )
    )
    return (
        with_partner.withColumn("_first", first_line)
        .select("list_file", "line_no", F.explode(issues).alias("issue"))
    )


def _tokens_of_cleaned(spark: SparkSession, base_dir: str, *keep: str) -> DataFrame:
    return S.with_tokens(common.cleaned(spark, base_dir, keep=keep))


def tweet_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned tweet: its whitespace tokens and its tag tokens, in order."""
    return _tokens_of_cleaned(spark, base_dir, "line_id").select("line_id", "tokens", "tag_tokens")


def tweet_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned tweet: positive and negative word hits, polarity and stored length."""
    c = common.cleaned(spark, base_dir)
    return S.tweet_polarity(c, common.word_scorer(spark, base_dir)).drop("tag_tokens")


TWEET_POLARITY_SQL = "WITH" + TOKENS_CTE + """
SELECT line_id, positive, negative, positive - negative AS polarity, tweet_length FROM polarity
"""


def _observations(spark: SparkSession, base_dir: str, *keep: str) -> DataFrame:
    c = common.cleaned(spark, base_dir, keep=keep)
    return S.hashtag_observations(S.tweet_polarity(c, common.word_scorer(spark, base_dir), keep=keep), keep=keep)


def hashtag_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tag-token occurrence: line_id, hashtag, polarity, tweet_length."""
    return _observations(spark, base_dir, "line_id")


HASHTAG_OBSERVATIONS_SQL = "WITH" + TOKENS_CTE + """
SELECT line_id, hashtag, polarity, tweet_length FROM observations
"""


def hashtag_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashtag token: the sum of polarity / stored length over its occurrences."""
    return S.sum_sentiment(_observations(spark, base_dir))


HASHTAG_SENTIMENT_SQL = "WITH" + TOKENS_CTE + """
SELECT hashtag, sum(polarity / tweet_length) AS sentiment FROM observations GROUP BY hashtag
"""


def run_sentiment(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write ``token<TAB>score`` lines sorted by token, replacing ``out_path``."""
    write_tsv(hashtag_sentiment(spark, base_dir), out_path, "hashtag", "sentiment", sort_by="hashtag")


def sorted_sentiment_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag sentiment ordered by token (UTF-8 byte order, as the output files)."""
    return hashtag_sentiment(spark, base_dir).orderBy("hashtag")


SORTED_SENTIMENT_OUTPUT_SQL = HASHTAG_SENTIMENT_SQL + "ORDER BY hashtag"


def export_sentiment_tsv(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write sentiment as ``token<TAB>score`` text lines and return the written lines."""
    from tagpulse.session import work_path
    from tagpulse.sources.text_files import read_lines

    path = out_path or work_path(spark, "sentiment-tsv")
    run_sentiment(spark, base_dir, path)
    return read_lines(spark, path).select(F.col("value").alias("line"))


def word_list_token_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per non-tag token occurrence of the cleaned tweets: line_id, token, weight."""
    toks = S.non_tag_tokens(common.cleaned(spark, base_dir))
    return common.word_scorer(spark, base_dir).token_weights(toks)


WORD_LIST_TOKEN_HITS_SQL = "WITH" + TOKENS_CTE + """
SELECT t.line_id, t.token, CAST(coalesce(w.weight, 0) AS INTEGER) AS weight
FROM tokens t LEFT JOIN words w ON w.word = t.token WHERE NOT t.is_tag
"""


def word_list_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word of the lists: weight and how many cleaned-tweet tokens matched it."""
    hits = word_list_token_hits(spark, base_dir).where(F.col("weight") != 0)
    per_word = hits.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("hits"))
    words = load_word_lists(spark, base_dir)
    return words.join(per_word, "word", "left").select(
        "word", "weight", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


WORD_LIST_HITS_SQL = "WITH" + TOKENS_CTE + """
SELECT w.word, w.weight, count(t.token) AS hits
FROM words w LEFT JOIN tokens t ON t.token = w.word AND NOT t.is_tag
GROUP BY w.word, w.weight
"""


def unmatched_frequent_words(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent non-tag tokens that no list covers: rank, token, occurrences."""
    misses = word_list_token_hits(spark, base_dir).where(F.col("weight") == 0)
    counts = misses.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    top = H.top_n(counts, n, value="occurrences", key="token")
    return H.with_rank(top, value="occurrences", key="token").select("rank", "token", "occurrences")


def word_list_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: tweets, non-tag tokens, positive and negative hits, tweets with a hit, neutral tweets."""
    c = common.cleaned(spark, base_dir, keep=())
    scored = common.word_scorer(spark, base_dir).score(S.with_tokens(c))
    per_tweet = scored.select(
        F.size(T.word_tokens("tokens")).alias("tokens"), "positive", "negative", "polarity"
    )
    return per_tweet.agg(
        F.count(F.lit(1)).alias("tweets"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("bigint").alias("positive_hits"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("bigint").alias("negative_hits"),
        F.count(F.when(F.col("positive") + F.col("negative") > 0, 1)).alias("tweets_with_hit"),
        F.count(F.when(F.col("polarity") == 0, 1)).alias("neutral_tweets"),
    )


WORD_LIST_COVERAGE_SQL = "WITH" + TOKENS_CTE + """,
tok AS (SELECT row_id, count(*) AS n FROM tokens WHERE NOT is_tag GROUP BY row_id)
SELECT count(*) AS tweets, CAST(coalesce(sum(coalesce(tok.n, 0)), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(positive), 0) AS BIGINT) AS positive_hits,
       CAST(coalesce(sum(negative), 0) AS BIGINT) AS negative_hits,
       count(*) FILTER (WHERE positive + negative > 0) AS tweets_with_hit,
       count(*) FILTER (WHERE positive = negative) AS neutral_tweets
FROM polarity p LEFT JOIN tok ON tok.row_id = p.row_id
"""


def hashtag_sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashtag token: tweets by polarity sign, summed sentiment and mean polarity."""
    return S.sentiment_summary(_observations(spark, base_dir))


HASHTAG_SENTIMENT_SUMMARY_SQL = "WITH" + TOKENS_CTE + """
SELECT hashtag, count(*) AS occurrences, count(*) FILTER (WHERE polarity > 0) AS positive,
       count(*) FILTER (WHERE polarity < 0) AS negative, count(*) FILTER (WHERE polarity = 0) AS neutral,
       sum(polarity / tweet_length) AS sentiment, avg(polarity) AS mean_polarity
FROM observations GROUP BY hashtag
"""


def sentiment_extremes(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most positive and ``n`` most negative hashtag tokens, ranked per side."""
    H.check_n(n)
    s = hashtag_sentiment(spark, base_dir).withColumn("_r", F.round("sentiment", 12))
    pos = s.where(F.col("sentiment") > 0).orderBy(F.col("_r").desc(), "hashtag").limit(n)
    neg = s.where(F.col("sentiment") < 0).orderBy(F.col("_r").asc(), "hashtag").limit(n)
    pos = H.with_rank(pos.withColumn("_k", F.col("_r")), value="_k").withColumn("side", F.lit("positive"))
    neg = H.with_rank(neg.withColumn("_k", -F.col("_r")), value="_k").withColumn("side", F.lit("negative"))
    return pos.unionByName(neg).select("side", "rank", "hashtag", "sentiment")


def top_hashtags_with_sentiment(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Top ``n`` hashtags by count with the sentiment of the same string and of all its token forms.

    The sentiment tables are cut down to the tags of the top list before they meet.
    """
    from tagpulse.plans.trends import top_n_hashtags

    top = top_n_hashtags(spark, base_dir, n)
    sent = hashtag_sentiment(spark, base_dir)
    keys = top.select("hashtag")
    exact = sent.join(keys, "hashtag", "left_semi")
    forms = (
        sent.withColumn("lead", T.leading_tag("hashtag"))
        .join(keys.withColumnRenamed("hashtag", "lead"), "lead", "left_semi")
        .groupBy("lead")
        .agg(F.sum("sentiment").alias("sentiment_all_forms"))
        .withColumnRenamed("lead", "hashtag")
    )
    out = top.join(exact, "hashtag", "left").join(forms, "hashtag", "left")
    order = Window.orderBy(F.col("n").desc(), F.col("hashtag"))
    return (
        out.withColumn("_o", F.row_number().over(order))
        .orderBy("_o")
        .select("hashtag", "n", "sentiment", "sentiment_all_forms")
    )


def hashtag_token_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (leading tag, whole token): occurrences of the token in the cleaned tweets."""
    c = common.cleaned(spark, base_dir, keep=())
    toks = c.select(F.explode(T.tag_tokens(T.tokenize("text"))).alias("token"))
    return toks.groupBy(T.leading_tag("token").alias("hashtag"), "token").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


HASHTAG_TOKEN_VARIANTS_SQL = "WITH" + TOKENS_CTE + """
SELECT regexp_extract(token, '^(#+[A-Za-z0-9_-]+)', 1) AS hashtag, token, count(*) AS occurrences
FROM tokens WHERE is_tag GROUP BY 1, 2
"""


def hashtag_sentiment_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing day and hashtag token: occurrences and summed sentiment."""
    obs = _observations(spark, base_dir, "landed_at").where(F.col("landed_at").isNotNull())
    return obs.groupBy(F.to_date("landed_at").alias("day"), "hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(S.contribution()).alias("sentiment")
    )


HASHTAG_SENTIMENT_BY_DAY_SQL = "WITH" + TOKENS_CTE + """
SELECT CAST(landed_at AS DATE) AS day, hashtag, count(*) AS occurrences, sum(polarity / tweet_length) AS sentiment
FROM observations WHERE landed_at IS NOT NULL GROUP BY 1, 2
"""


UNMATCHED_FREQUENT_WORDS_SQL = "WITH" + TOKENS_CTE + """,
misses AS (
  SELECT t.token, count(*) AS occurrences FROM tokens t LEFT JOIN words w ON w.word = t.token
  WHERE NOT t.is_tag AND w.word IS NULL GROUP BY t.token
)
SELECT CAST(rank AS INTEGER) AS rank, token, occurrences FROM (
  SELECT *, row_number() OVER (ORDER BY occurrences DESC, token) AS rank FROM misses
) WHERE rank <= 100
"""

SENTIMENT_EXTREMES_SQL = "WITH" + TOKENS_CTE + """,
s AS (SELECT hashtag, sum(polarity / tweet_length) AS sentiment FROM observations GROUP BY hashtag),
ranked AS (
  SELECT 'positive' AS side, row_number() OVER (ORDER BY round(sentiment, 12) DESC, hashtag) AS rank,
         hashtag, sentiment
  FROM s WHERE sentiment > 0
  UNION ALL
  SELECT 'negative' AS side, row_number() OVER (ORDER BY round(sentiment, 12) ASC, hashtag) AS rank,
         hashtag, sentiment
  FROM s WHERE sentiment < 0
)
SELECT side, CAST(rank AS INTEGER) AS rank, hashtag, sentiment FROM ranked WHERE rank <= 10
"""

TOP_HASHTAGS_WITH_SENTIMENT_SQL = "WITH" + TOKENS_CTE + r""",
s AS (SELECT hashtag, sum(polarity / tweet_length) AS sentiment FROM observations GROUP BY hashtag),
occ AS (
  SELECT unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1)) AS hashtag FROM cleaned
),
top AS (SELECT hashtag, count(*) AS n FROM occ GROUP BY hashtag ORDER BY n DESC, hashtag LIMIT 20),
forms AS (
  SELECT regexp_extract(hashtag, '^(#+[A-Za-z0-9_-]+)', 1) AS lead, sum(sentiment) AS sentiment_all_forms
  FROM s GROUP BY 1
)
SELECT t.hashtag, t.n, s.sentiment, f.sentiment_all_forms
FROM top t LEFT JOIN s ON s.hashtag = t.hashtag LEFT JOIN forms f ON f.lead = t.hashtag
ORDER BY t.n DESC, t.hashtag
"""

VALIDATE_WORD_LISTS_SQL = r"""
WITH w AS (
  SELECT list_file, line_no,
         lower(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END) AS word
  FROM word_lines
),
partnered AS (
  SELECT *, CASE list_file WHEN 'positive_words_es.txt' THEN 'negative_words_es.txt'
                           WHEN 'negative_words_es.txt' THEN 'positive_words_es.txt' END AS partner
  FROM w
)
SELECT list_file, line_no, 'empty' AS issue FROM w WHERE word = ''
UNION ALL
SELECT list_file, line_no, 'duplicate' FROM (
  SELECT *, min(line_no) OVER (PARTITION BY list_file, word) AS first_line FROM w
) WHERE line_no > first_line
UNION ALL
SELECT a.list_file, a.line_no, 'in_both' FROM partnered a
WHERE EXISTS (SELECT 1 FROM w b WHERE b.list_file = a.partner AND b.word = a.word)
UNION ALL
SELECT list_file, line_no, 'outer_space' FROM w WHERE regexp_matches(word, '^[ \t]|[ \t]$')
UNION ALL
SELECT list_file, line_no, 'non_ascii' FROM w WHERE regexp_matches(word, '[^\x00-\x7F]')
UNION ALL
SELECT list_file, line_no, 'comment' FROM w WHERE prefix(word, ';')
"""


def hashtag_sentiment_window(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Hashtag sentiment over each span of ``days`` calendar days, one ending on every day of the data.

    Each daily sum is added to the windows that hold its day, so the cost grows
    with the daily sums and not with the tweets in a window.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    daily = checkpointed(hashtag_sentiment_by_day(spark, base_dir))
    last = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    ends = F.sequence(F.col("day"), F.least(F.date_add("day", days - 1), last), F.expr("INTERVAL 1 DAY"))
    return daily.select(F.explode(ends).alias("window_end"), "hashtag", "occurrences", "sentiment").groupBy("window_end", "hashtag").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("sentiment").alias("sentiment")
    )


HASHTAG_SENTIMENT_WINDOW_SQL = f"""
WITH daily AS MATERIALIZED ({HASHTAG_SENTIMENT_BY_DAY_SQL}),
ends AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS window_end FROM daily)
SELECT window_end, hashtag, CAST(sum(occurrences) AS BIGINT) AS occurrences, sum(sentiment) AS sentiment
FROM ends JOIN daily ON day BETWEEN window_end - 6 AND window_end GROUP BY window_end, hashtag
"""

TWEET_TOKENS_SQL = "WITH" + CLEANED_CTE + r"""
SELECT line_id, tokens, list_filter(tokens, lambda t: regexp_matches(t, '^#+[A-Za-z0-9_-]')) AS tag_tokens
FROM (SELECT line_id, list_filter(string_split_regex(text, '[ \t\n\x0B\f\r]'), lambda t: t <> '') AS tokens FROM cleaned)
"""
