"""Human sentiment labels: consensus, annotator quality and a learned classifier.

Every step is an aggregation or a key join on ``line_id``; label tables grow
with the labelled share of the dump, so joins are left to the planner (with
adaptive execution it broadcasts a side only when it is small at run time).
Joins against the dump first cut it down to the labelled lines, then drop
replayed copies, so the big side is never deduplicated as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.operators import sentiment as S
from tagpulse.operators.parsing import parse_raw_lines
from tagpulse.plans import common
from tagpulse.plans.common import PARSED_CTE, TOKENS_CTE, WORDS_CTE
from tagpulse.session import checkpointed, work_path
from tagpulse.sinks.tables import path_exists, replaced_table
from tagpulse.sources import tables


HOLDOUT_MODULUS = 5  # lines with line_id % 5 == 0 are held out


def counted_labels(labels: DataFrame) -> DataFrame:
    """Per (line_id, annotator): the latest non-null label, ties to the larger label_id."""
    order = F.when(F.col("label").isNotNull(), F.struct("labeled_at", "label_id"))
    return (
        labels.groupBy("line_id", "annotator")
        .agg(F.max_by("label", order).alias("label"))
    )


def consensus_of(counted: DataFrame) -> DataFrame:
    """Per line: judgements counted, majority label (null on a tie or none), agreement."""
    c = {v: F.count(F.when(F.col("label") == v, 1)) for v in (-1, 0, 1)}
    per_line = counted.groupBy("line_id").agg(
        F.count("label").cast("int").alias("judgements"),
        c[-1].alias("c_neg"), c[0].alias("c_zero"), c[1].alias("c_pos"),
    )
    top = F.greatest("c_neg", "c_zero", "c_pos")
    winners = sum((F.col(x) == top).cast("int") for x in ("c_neg", "c_zero", "c_pos"))
    consensus = (
        F.when((F.col("judgements") == 0) | (winners > 1), F.lit(None))
        .when(F.col("c_pos") == top, F.lit(1))
        .when(F.col("c_zero") == top, F.lit(0))
        .otherwise(F.lit(-1))
        .cast("int")
    )
    return per_line.select(
        "line_id",
        "judgements",
        consensus.alias("consensus"),
        F.when(consensus.isNotNull(), top / F.col("judgements")).alias("agreement"),
    )


def label_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """One consensus label per labelled line: line_id, judgements, consensus, agreement."""
    return consensus_of(counted_labels(tables.post_labels(spark, base_dir)))


COUNTED_LABELS_CTE = """
counted AS (
  SELECT line_id, annotator, arg_max(label, (labeled_at, label_id)) FILTER (WHERE label IS NOT NULL) AS label
  FROM post_labels GROUP BY line_id, annotator
),
per_line AS (
  SELECT line_id, CAST(count(label) AS INTEGER) AS judgements,
         count(*) FILTER (WHERE label = -1) AS c_neg, count(*) FILTER (WHERE label = 0) AS c_zero,
         count(*) FILTER (WHERE label = 1) AS c_pos
  FROM counted GROUP BY line_id
),
consensus AS (
  SELECT line_id, judgements,
         CASE WHEN judgements = 0 THEN NULL
              WHEN (c_neg = greatest(c_neg, c_zero, c_pos))::INT + (c_zero = greatest(c_neg, c_zero, c_pos))::INT
                   + (c_pos = greatest(c_neg, c_zero, c_pos))::INT > 1 THEN NULL
              WHEN c_pos = greatest(c_neg, c_zero, c_pos) THEN 1
              WHEN c_zero = greatest(c_neg, c_zero, c_pos) THEN 0 ELSE -1 END::INTEGER AS consensus,
         greatest(c_neg, c_zero, c_pos) / judgements AS top_share
  FROM per_line
)"""

LABEL_CONSENSUS_SQL = "WITH" + COUNTED_LABELS_CTE + """
SELECT line_id, judgements, consensus, CASE WHEN consensus IS NOT NULL THEN top_share END AS agreement
FROM consensus
"""


def annotator_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per annotator: lines labelled, lines with a consensus, agreements and the rate."""
    counted = counted_labels(tables.post_labels(spark, base_dir))
    cons = consensus_of(counted).select("line_id", "consensus")
    j = counted.where(F.col("label").isNotNull()).join(cons, "line_id", "left")
    return j.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("judgements"),
        F.count("consensus").alias("with_consensus"),
        F.count(F.when(F.col("label") == F.col("consensus"), 1)).alias("agreed"),
    ).withColumn(
        "agreement_rate",
        F.when(F.col("with_consensus") > 0, F.col("agreed") / F.col("with_consensus")),
    )


ANNOTATOR_AGREEMENT_SQL = "WITH" + COUNTED_LABELS_CTE + """
SELECT c.annotator, count(*) AS judgements, count(s.consensus) AS with_consensus,
       count(*) FILTER (WHERE c.label = s.consensus) AS agreed,
       CASE WHEN count(s.consensus) > 0 THEN (count(*) FILTER (WHERE c.label = s.consensus)) / count(s.consensus) END
         AS agreement_rate
FROM counted c LEFT JOIN consensus s ON s.line_id = c.line_id
WHERE c.label IS NOT NULL GROUP BY c.annotator
"""


def labelled_texts(spark: SparkSession, base_dir: str, lines: DataFrame) -> DataFrame:
    """``lines`` joined to the lower-cased parsed text of their line, one row per line_id."""
    raw = common.raw_lines(spark, base_dir, "line_id", "value").join(
        lines.select("line_id"), "line_id", "left_semi"
    )
    texts = (
        parse_raw_lines(raw)
        .groupBy("line_id")
        .agg(F.first("text").alias("text"))
        .where(F.col("text").isNotNull())
    )
    return lines.join(texts, "line_id").withColumn("text", F.lower("text"))


def word_list_label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines by (human consensus, sign of the word-list polarity of their text)."""
    texts = _labelled(spark, base_dir)
    scored = common.word_scorer(spark, base_dir).score(S.with_tokens(texts))
    return scored.groupBy("consensus", F.signum("polarity").cast("int").alias("list_sign")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def log_odds_of(texts: DataFrame, min_count: int) -> DataFrame:
    """Tokens of labelled texts (``consensus``, ``text``) by how strongly they separate positive from negative ones."""
    toks = S.non_tag_tokens(texts.where(F.col("consensus").isin(1, -1)), keep=("consensus",))
    # The table has one row per distinct token; both its totals and its rows are needed.
    per_token = checkpointed(toks.groupBy("token").agg(
        F.count_if(F.col("consensus") == 1).alias("pos_count"), F.count_if(F.col("consensus") == -1).alias("neg_count")
    ))
    p, n, v = per_token.agg(
        F.coalesce(F.sum("pos_count"), F.lit(0)), F.coalesce(F.sum("neg_count"), F.lit(0)), F.count(F.lit(1))
    ).first()
    log_odds = F.log((F.col("pos_count") + 1) / F.lit(float(p + v))) - F.log((F.col("neg_count") + 1) / F.lit(float(n + v)))
    return per_token.where(F.col("pos_count") + F.col("neg_count") >= min_count).withColumn("log_odds", log_odds)


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line with a consensus and a text, once: line_id, consensus, lower-cased text."""
    cons = label_consensus(spark, base_dir).where(F.col("consensus").isNotNull())
    return labelled_texts(spark, base_dir, cons).select("line_id", "consensus", "text")


def word_label_log_odds(spark: SparkSession, base_dir: str, min_count: int = 5) -> DataFrame:
    """Tokens by how strongly they separate positive from negative labelled lines."""
    return log_odds_of(_labelled(spark, base_dir), min_count)


# Non-tag tokens of the lines with a consensus: line_id, consensus, token (null for a line without any).
LABELLED_TOKENS_CTE = PARSED_CTE + "," + COUNTED_LABELS_CTE + r""",
labelled AS (
  SELECT line_id, any_value(consensus) AS consensus, lower(any_value(text)) AS text
  FROM consensus JOIN parsed USING (line_id) WHERE consensus IS NOT NULL AND text IS NOT NULL GROUP BY line_id
),
labelled_tokens AS (
  SELECT line_id, consensus, unnest(CASE WHEN len(t) = 0 THEN [NULL] ELSE t END) AS token FROM (
    SELECT *, list_filter(string_split_regex(text, '[ \t\n\x0B\f\r]'),
                          lambda x: x <> '' AND NOT regexp_matches(x, '^#+[A-Za-z0-9_-]')) AS t FROM labelled
  )
)"""


def _log_odds_cte(name: str, lines: str) -> str:
    return f""",
{name}_counts AS (
  SELECT token, count(*) FILTER (WHERE consensus = 1) AS pos_count, count(*) FILTER (WHERE consensus = -1) AS neg_count
  FROM labelled_tokens WHERE consensus <> 0 AND token IS NOT NULL AND {lines} GROUP BY token
),
{name} AS (
  SELECT token, pos_count, neg_count, ln((pos_count + 1) / (p + v)) - ln((neg_count + 1) / (n + v)) AS log_odds
  FROM {name}_counts, (SELECT sum(pos_count) AS p, sum(neg_count) AS n, count(*) AS v FROM {name}_counts)
  WHERE pos_count + neg_count >= 5
)"""


WORD_LABEL_LOG_ODDS_SQL = "WITH" + LABELLED_TOKENS_CTE + _log_odds_cte("odds", "true") + "\nSELECT * FROM odds"

WORD_LIST_LABEL_AGREEMENT_SQL = "WITH" + LABELLED_TOKENS_CTE + "," + WORDS_CTE + """
SELECT consensus, list_sign, count(*) AS lines FROM (
  SELECT line_id, consensus, CAST(sign(sum(coalesce(weight, 0))) AS INTEGER) AS list_sign
  FROM labelled_tokens LEFT JOIN words ON word = token GROUP BY line_id, consensus
) GROUP BY consensus, list_sign
"""


def _unlisted(odds: DataFrame, words: DataFrame) -> DataFrame:
    """Tokens that lean to one side and are on no list, with the weight of the list they would join."""
    leaning = odds.where(F.abs("log_odds") > 1e-12).join(words.select(F.col("word").alias("token")), "token", "left_anti")
    return leaning.select("token", F.signum("log_odds").cast("int").alias("weight"), "log_odds")


def word_list_candidates(spark: SparkSession, base_dir: str, min_count: int = 5, out_path: str | None = None) -> DataFrame:
    """Words that human labels mark as positive or negative but no list holds, written out for review.

    ``occurrences`` is how often the word stands in the cleaned tweets. The
    word lists themselves stay as they are.
    """
    found = _unlisted(word_label_log_odds(spark, base_dir, min_count), common.word_table(spark, base_dir))
    used = S.non_tag_tokens(common.cleaned(spark, base_dir, keep=()), keep=()).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    candidates = found.join(used, "token", "left").fillna(0, ["occurrences"])
    return replaced_table(candidates, out_path or work_path(spark, "word-list-candidates"))


WORD_LIST_CANDIDATES_SQL = "WITH" + TOKENS_CTE + "," + LABELLED_TOKENS_CTE + _log_odds_cte("odds", "true") + """
SELECT o.token, CAST(sign(log_odds) AS INTEGER) AS weight, log_odds,
       (SELECT count(*) FROM tokens t WHERE t.token = o.token AND NOT t.is_tag) AS occurrences
FROM odds o WHERE abs(log_odds) > 1e-12 AND o.token NOT IN (SELECT word FROM words)
"""


def word_list_extension_trial(spark: SparkSession, base_dir: str, min_log_odds: float = 1.0, min_count: int = 5) -> DataFrame:
    """Whether the word lists agree better with held-out human labels once the candidate words join them.

    The candidates come from the other labelled lines alone. The lists are
    joined to the tokens rather than collected, since candidates grow with the
    labels.
    """
    held_out = F.pmod("line_id", F.lit(HOLDOUT_MODULUS)) == 0
    lines = checkpointed(_labelled(spark, base_dir))
    current = common.word_table(spark, base_dir).select("word", "weight")
    learned = _unlisted(log_odds_of(lines.where(~held_out), min_count), current).where(F.abs("log_odds") >= min_log_odds)
    words = current.withColumn("listed", F.lit(True)).unionByName(
        learned.select(F.col("token").alias("word"), "weight", F.lit(False).alias("listed"))
    )
    tokens = lines.where(held_out).select(
        "line_id", "consensus", F.explode_outer(T.word_tokens(T.tokenize("text"))).alias("word")
    )
    weight = F.coalesce("weight", F.lit(0))
    scored = tokens.join(words, "word", "left").groupBy("line_id", "consensus").agg(
        F.sum(F.when(F.col("listed"), weight).otherwise(0)).alias("current"), F.sum(weight).alias("extended")
    )
    counts = "word_lists string, words long, lines long, agreeing long"
    # Each part has a row for both lists, so both are reported whatever is missing.
    parts = [
        spark.createDataFrame([("current", 0, 0, 0), ("extended", 0, 0, 0)], counts),
        words.selectExpr("stack(2, 'current', int(listed), 'extended', 1) AS (word_lists, words)").selectExpr(
            "word_lists", "bigint(words) AS words", "0L AS lines", "0L AS agreeing"
        ),
        scored.selectExpr("consensus", "stack(2, 'current', current, 'extended', extended) AS (word_lists, polarity)").selectExpr(
            "word_lists", "0L AS words", "1L AS lines", "bigint(int(signum(polarity)) = consensus) AS agreeing"
        ),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.groupBy("word_lists").agg(*[F.sum(c).alias(c) for c in ("words", "lines", "agreeing")])


WORD_LIST_EXTENSION_TRIAL_SQL = "WITH" + LABELLED_TOKENS_CTE + "," + WORDS_CTE + _log_odds_cte(
    "odds", "((line_id % 5) + 5) % 5 <> 0") + """,
lists AS (
  SELECT 'current' AS word_lists, word, weight FROM words
  UNION ALL SELECT 'extended', word, weight FROM words
  UNION ALL SELECT 'extended', token, CAST(sign(log_odds) AS INTEGER) FROM odds
            WHERE abs(log_odds) >= 1 AND token NOT IN (SELECT word FROM words)
),
signs AS (
  SELECT k.word_lists, t.line_id, consensus, sign(sum(coalesce(l.weight, 0))) AS list_sign
  FROM labelled_tokens t CROSS JOIN (VALUES ('current'), ('extended')) k(word_lists)
  LEFT JOIN lists l ON l.word = t.token AND l.word_lists = k.word_lists
  WHERE line_id % 5 = 0 GROUP BY ALL
)
SELECT k.word_lists, (SELECT count(*) FROM lists l WHERE l.word_lists = k.word_lists) AS words,
       (SELECT count(*) FROM signs s WHERE s.word_lists = k.word_lists) AS lines,
       (SELECT count(*) FROM signs s WHERE s.word_lists = k.word_lists AND list_sign = consensus) AS agreeing
FROM (VALUES ('current'), ('extended')) k(word_lists)
"""


# --- learned tweet sentiment ------------------------------------------------

def _classifier_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer, VectorAssembler

    from tagpulse.functions.text import WHITESPACE_RUN

    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=WHITESPACE_RUN, toLowercase=True)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    tf1 = HashingTF(inputCol="words", outputCol="tf1", numFeatures=1 << 15)
    tf2 = HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=1 << 15)
    idf1 = IDF(inputCol="tf1", outputCol="idf1", minDocFreq=2)
    idf2 = IDF(inputCol="tf2", outputCol="idf2", minDocFreq=2)
    assemble = VectorAssembler(inputCols=["idf1", "idf2"], outputCol="features")
    label = SQLTransformer(statement="SELECT *, CAST(consensus + 1 AS DOUBLE) AS label FROM __THIS__")
    lr = LogisticRegression(family="multinomial", regParam=0.02, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[label, tok, bigrams, tf1, tf2, idf1, idf2, assemble, lr])


def train_sentiment_model(spark: SparkSession, base_dir: str, model_path: str | None = None, lines: DataFrame | None = None):
    """Fit the tweet classifier on the training lines and save it; returns (model, path).

    ``lines`` are the labelled texts where the caller has stored them already.
    Fitting reads them many times, and each time every partition sends sums as
    large as the model; so the texts are stored once and fill one partition a core.
    """
    if lines is None:
        lines = checkpointed(_labelled(spark, base_dir))
    train = lines.where(F.pmod("line_id", F.lit(HOLDOUT_MODULUS)) != 0)
    model = _classifier_pipeline().fit(train.coalesce(spark.sparkContext.defaultParallelism))
    path = model_path or work_path(spark, "sentiment-model")
    model.write().overwrite().save(path)
    return model, path


def _predict(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("predicted", (F.col("prediction") - 1).cast("int"))


def train_post_sentiment_classifier(spark: SparkSession, base_dir: str,
                                    model_path: str | None = None) -> DataFrame:
    """Predicted sentiment (-1, 0, 1) for every Spanish line with text."""
    model, _ = train_sentiment_model(spark, base_dir, model_path)
    spanish = (
        common.parsed(spark, base_dir)
        .where((F.col("lang") == "es") & F.col("text").isNotNull())
        .groupBy("line_id")
        .agg(F.first("text").alias("text"))
        .withColumn("consensus", F.lit(0))
    )
    return _predict(model, spanish).select("line_id", "predicted")


def sentiment_classifier_report(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out accuracy of the classifier beside that of the word-list polarity sign."""
    lines = checkpointed(_labelled(spark, base_dir))
    model, _ = train_sentiment_model(spark, base_dir, model_path, lines)
    held = lines.where(F.pmod("line_id", F.lit(HOLDOUT_MODULUS)) == 0)
    scored = common.word_scorer(spark, base_dir).score(S.with_tokens(_predict(model, held)))
    return scored.agg(
        F.count(F.lit(1)).alias("held_out_lines"),
        F.avg((F.col("predicted") == F.col("consensus")).cast("double")).alias("model_accuracy"),
        F.avg((F.signum("polarity").cast("int") == F.col("consensus")).cast("double")).alias("word_list_accuracy"),
    )


def learned_hashtag_sentiment(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Hashtag sentiment with each tweet's predicted label in place of its word-list polarity.

    A model saved at ``model_path`` is used as it is; otherwise one is trained
    and saved there. The label is predicted on the tweet's own row, without a join.
    """
    from pyspark.ml import PipelineModel

    if model_path and path_exists(spark, model_path):
        model = PipelineModel.load(model_path)
    else:
        model, _ = train_sentiment_model(spark, base_dir, model_path)
    tweets = _predict(model, common.cleaned(spark, base_dir).withColumn("consensus", F.lit(0)))
    return S.sum_sentiment(tweets.select(
        F.explode(T.tag_tokens(T.tokenize("text"))).alias("hashtag"),
        F.col("predicted").alias("polarity"), T.stored_length("text").alias("tweet_length"),
    ))
