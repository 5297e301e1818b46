"""Small hand-built rows covering each parsing, counting and scoring rule.

All rows here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import hashtags as H
from tagpulse.operators import parsing
from tagpulse.operators import sentiment as S
from tagpulse.operators import stored
from tagpulse.sources.word_lists import WordListError, load_word_lists, words_from_lines

SEP = ", ' ; ', "
RAW = [
    "('#Sol Bien bien'" + SEP + "u'x'" + SEP + "u'es'" + SEP + "0)",
    "('mal dia #sol #sol'" + SEP + "u'x'" + SEP + "u'es'" + SEP + "0)",
    "('gran #sol! y ##luna'" + SEP + "u'x'" + SEP + "u'es'" + SEP + "0)",
    "('bien, raro #mar-azul#x'" + SEP + "u'x'" + SEP + "u'es'" + SEP + "0)",
    "('\\xc3\\xa9xito #ma\\xc3\\xb1ana\\n#oculto'" + SEP + "u'x'" + SEP + "u'es'" + SEP + "0)",
    "('#zona  mal'" + SEP + "u'x'" + SEP + "u'es'" + SEP + "0)",
    "('good #sol'" + SEP + "u'x'" + SEP + "u'en'" + SEP + "0)",
    "('sin etiqueta a#b # c'" + SEP + "u'x'" + SEP + "u'es'" + SEP + "0)",
    "(''" + SEP + "u'x'" + SEP + "u'es'" + SEP + "0)",
    "junk",
    "('" + SEP + "u'x'" + SEP + "u'es'" + SEP + "0)",
    "('#sol'" + SEP + "u'x'" + SEP + "u'es')",
]
POSITIVE = ["bien", "gran", "raro", "éxito"]  # the accented word never meets escaped text
NEGATIVE = ["mal", "raro"]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame([(i, "f.txt", v) for i, v in enumerate(RAW)], "line_id long, dump_file string, value string")


@pytest.fixture
def words(spark):
    pos = spark.createDataFrame([(w,) for w in POSITIVE], "value string")
    neg = spark.createDataFrame([(w,) for w in NEGATIVE], "value string")
    return words_from_lines(pos, neg)


def test_clean_keeps_six_rows(raw):
    rows = parsing.clean_tweets(raw).orderBy("line_id").collect()
    assert [r.line_id for r in rows] == [0, 1, 2, 3, 4, 5]
    assert rows[0].text == "#sol bien bien"
    assert rows[5].text == "#zona  mal"


def test_counts_and_top_n(raw):
    counts = H.count_hashtags(H.hashtags_of(parsing.clean_tweets(raw)))
    got = {r.hashtag: r.n for r in counts.collect()}
    assert got == {"#sol": 4, "##luna": 1, "#ma": 1, "#mar-azul": 1, "#zona": 1}
    top = [r.hashtag for r in H.top_n(counts, 3).collect()]
    assert top == ["#sol", "##luna", "#ma"]
    assert H.top_n(counts, 0).count() == 0
    assert H.top_n(counts, 50).count() == 5
    with pytest.raises(ValueError):
        H.top_n(counts, -1)


def test_buckets(raw):
    counts = H.count_hashtags(H.hashtags_of(parsing.clean_tweets(raw)))
    k3 = {r.hashtag: r.bucket for r in H.with_bucket(counts, 3).collect()}
    k4 = {r.hashtag: r.bucket for r in H.with_bucket(counts, 4).collect()}
    assert k3 == {"#sol": 2, "##luna": 0, "#ma": 1, "#mar-azul": 1, "#zona": 2}
    assert k4 == {"#sol": 3, "##luna": 3, "#ma": 1, "#mar-azul": 1, "#zona": 2}
    with pytest.raises(ValueError):
        H.with_bucket(counts, 0)


def test_sentiment_values(raw, words):
    scorer = S.WordScorer(words)
    got = {r.hashtag: r.sentiment for r in S.hashtag_sentiment(parsing.clean_tweets(raw), scorer).collect()}
    want = {
        "##luna": 1 / 20,
        "#ma\\xc3\\xb1ana\\n#oculto": 0.0,
        "#mar-azul#x": 1 / 23,
        "#sol": 2 / 15 - 2 / 18,
        "#sol!": 1 / 20,
        "#zona": -1 / 11,
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-12, k


def test_duplicated_tweet_doubles_everything(spark, raw, words):
    scorer = S.WordScorer(words)
    once = parsing.clean_tweets(raw)
    twice = parsing.clean_tweets(raw.unionByName(raw))
    c1 = {r.hashtag: r.n for r in H.count_hashtags(H.hashtags_of(once)).collect()}
    c2 = {r.hashtag: r.n for r in H.count_hashtags(H.hashtags_of(twice)).collect()}
    assert c2 == {k: 2 * v for k, v in c1.items()}
    s1 = {r.hashtag: r.sentiment for r in S.hashtag_sentiment(once, scorer).collect()}
    s2 = {r.hashtag: r.sentiment for r in S.hashtag_sentiment(twice, scorer).collect()}
    assert all(abs(s2[k] - 2 * s1[k]) <= 1e-12 for k in s1)


def test_quarantine_reasons(spark):
    rows = [
        (1, None),
        (2, "junk"),
        (3, "(" + SEP + "u'x'" + SEP + "u'es'"),
        (4, "('ok'" + SEP + "u'x'" + SEP + "u'es')"),
        (5, "('ok'" + SEP + "u'x'" + SEP + "u'es'\r"),
        (6, "('ok'" + SEP + "u'x'" + SEP + "u'es'\r\r"),
    ]
    df = spark.createDataFrame(rows, "line_id long, value string").withColumn("dump_file", F.lit("f"))
    got = {r.line_id: r.reason for r in parsing.quarantine_malformed(df).collect()}
    assert got == {1: "null_value", 2: "too_few_fields", 3: "short_text_field", 4: "bad_lang_field",
                   6: "bad_lang_field"}


def test_count_line_parsing(spark):
    # Made-up stored count lines, including malformed ones.
    lines = ["\t#a\t5", " #a\t7\r", "#b\t9223372036854775807", "#c\t9223372036854775808", "#d", "",
             "#e 1 2", "#f\t+3", "#g\t0004"]
    df = spark.createDataFrame([("p", i + 1, v) for i, v in enumerate(lines)], "part_file string, line_no int, value string")
    reasons = {r.line_no: r.reason for r in stored.invalid_count_lines(df).collect()}
    assert reasons == {4: "bad_count", 5: "no_count", 6: "empty", 7: "extra_fields", 8: "bad_count"}
    totals = {r.hashtag: (r.n, r.lines) for r in stored.consolidate_counts(df).collect()}
    assert totals == {"#a": (12, 2), "#b": (9223372036854775807, 1), "#g": (4, 1)}


def test_word_lists_merge_case_and_fail_when_missing(spark):
    # Made-up word-list lines with CRLF endings and case variants.
    lines = [("pos.txt", 1, "Bien\r"), ("pos.txt", 2, "bien\r"), ("pos.txt", 3, "\r"), ("neg.txt", 1, "bien"),
             ("neg.txt", 2, "mal ")]
    df = spark.createDataFrame(lines, "list_file string, line_no int, value string")
    got = {r.word: r.weight for r in load_word_lists(df, "pos.txt", "neg.txt").collect()}
    assert got == {"bien": 1, "mal ": -1}
    with pytest.raises(WordListError):
        load_word_lists(df, "pos.txt", "missing.txt")


def test_empty_input_keeps_schema(spark, words):
    empty = spark.createDataFrame([], "line_id long, value string")
    cleaned = parsing.clean_tweets(empty)
    counts = H.count_hashtags(H.hashtags_of(cleaned))
    assert counts.count() == 0 and counts.columns == ["hashtag", "n"]
    sent = S.hashtag_sentiment(cleaned, S.WordScorer(words))
    assert sent.count() == 0 and sent.columns == ["hashtag", "sentiment"]
