"""Inputs shared by the jobs, and SQL fragments for cross-checking them.

Each job is a function ``job(spark, base_dir, **params) -> DataFrame`` over the
tables under ``base_dir``. The helpers below build the frames most jobs start
from; they are lazy, so Catalyst sees one plan from the Parquet scan to the
result and prunes columns and pushes filters through the whole of it.

The ``*_CTE`` strings are DuckDB SQL for the same inputs. They state the rules
in a second, independent form; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import parsing
from tagpulse.operators.sentiment import WordScorer
from tagpulse.sources import tables
from tagpulse.sources.word_lists import NEGATIVE_ES, POSITIVE_ES, load_word_lists


def raw_lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return tables.tweet_lines(spark, base_dir, *columns)


def cleaned(spark: SparkSession, base_dir: str, keep: Sequence[str] = ("line_id",), lang: str = "es") -> DataFrame:
    """Cleaned tweets of ``lang`` with the ``keep`` columns of their raw line."""
    raw = raw_lines(spark, base_dir, *dict.fromkeys([*keep, "value"]))
    return parsing.clean_tweets(raw, lang=lang, keep=keep)


def parsed(spark: SparkSession, base_dir: str, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    raw = raw_lines(spark, base_dir, *dict.fromkeys([*keep, "value"]))
    return parsing.parse_raw_lines(raw, keep=keep)


def word_table(spark: SparkSession, base_dir: str, positive_file: str = POSITIVE_ES,
               negative_file: str = NEGATIVE_ES) -> DataFrame:
    return load_word_lists(tables.word_lines(spark, base_dir), positive_file, negative_file)


def word_scorer(spark: SparkSession, base_dir: str, positive_file: str = POSITIVE_ES,
            negative_file: str = NEGATIVE_ES) -> WordScorer:
    """The word lists of ``base_dir``, read anew on each call, ready to score tokens."""
    return WordScorer(word_table(spark, base_dir, positive_file, negative_file))


# --- DuckDB forms of the shared inputs -------------------------------------

# Raw lines with one trailing CR removed, lower-cased, split into fields.
LOWER_FIELDS_CTE = r"""
lower_fields AS (
  SELECT line_id, dump_file, landed_at,
         string_split(lower(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1)
                                 ELSE value END), ', '' ; '',') AS f
  FROM tweet_lines WHERE value IS NOT NULL
)"""

# Cleaned Spanish tweets: line_id, dump_file, landed_at, text.
CLEANED_CTE = LOWER_FIELDS_CTE + r""",
cleaned AS (
  SELECT line_id, dump_file, landed_at, substr(f[1], 3, length(f[1]) - 3) AS text
  FROM lower_fields
  WHERE f[3] = ' u''es''' AND length(f[1]) >= 3
    AND regexp_matches(substr(f[1], 3, length(f[1]) - 3), '(^|[ \t\n\x0B\f\r])#+[A-Za-z0-9_-]')
)"""

# Raw lines parsed with case kept: line_id, dump_file, landed_at, user, lang, text.
PARSED_CTE = r"""
case_fields AS (
  SELECT line_id, dump_file, landed_at, value,
         string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1)
                           ELSE value END, ', '' ; '',') AS f
  FROM tweet_lines
),
parsed AS (
  SELECT line_id, dump_file, landed_at, f,
         CASE WHEN regexp_matches(f[2], '^ u''[^'']+''$') THEN substr(f[2], 4, length(f[2]) - 4) END AS "user",
         lower(CASE WHEN regexp_matches(f[3], '^ u''[^'']+''$') THEN substr(f[3], 4, length(f[3]) - 4) END) AS lang,
         CASE WHEN value IS NOT NULL AND len(f) >= 3 AND length(f[1]) >= 3
              THEN substr(f[1], 3, length(f[1]) - 3) END AS text
  FROM case_fields
)"""

# Hashtag occurrences of the cleaned tweets: line_id, pos, hashtag (+ context).
OCCURRENCES_CTE = CLEANED_CTE + r""",
occurrences AS (
  SELECT line_id, dump_file, landed_at, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos,
         unnest(tags) AS hashtag
  FROM (SELECT line_id, dump_file, landed_at,
               regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)', 1) AS tags
        FROM cleaned)
)"""

# Word lists: word, weight (positive wins).
WORDS_CTE = r"""
words AS (
  SELECT word, CAST(max(weight) AS INTEGER) AS weight FROM (
    SELECT lower(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END) AS word,
           CASE WHEN list_file = 'positive_words_es.txt' THEN 1 ELSE -1 END AS weight
    FROM word_lines WHERE list_file IN ('positive_words_es.txt', 'negative_words_es.txt')
  ) WHERE word <> '' GROUP BY word
)"""

# Tokens of the cleaned tweets, numbered per tweet: line_id, row_id, tok_no, token.
TOKENS_CTE = CLEANED_CTE + "," + WORDS_CTE + r""",
cleaned_rows AS (SELECT row_number() OVER () AS row_id, * FROM cleaned),
tokens AS (
  SELECT row_id, line_id, token, regexp_matches(token, '^#+[A-Za-z0-9_-]') AS is_tag
  FROM (SELECT row_id, line_id, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]')) AS token FROM cleaned_rows)
  WHERE token <> ''
),
polarity AS (
  SELECT c.row_id, c.line_id, c.landed_at,
         CAST(coalesce(sum(CASE WHEN w.weight = 1 THEN 1 ELSE 0 END), 0) AS INTEGER) AS positive,
         CAST(coalesce(sum(CASE WHEN w.weight = -1 THEN 1 ELSE 0 END), 0) AS INTEGER) AS negative,
         CAST(length(c.text) + 1 AS INTEGER) AS tweet_length
  FROM cleaned_rows c
  LEFT JOIN tokens t ON t.row_id = c.row_id AND NOT t.is_tag
  LEFT JOIN words w ON w.word = t.token
  GROUP BY c.row_id, c.line_id, c.landed_at, c.text
),
observations AS (
  SELECT p.line_id, p.landed_at, t.token AS hashtag, p.positive - p.negative AS polarity, p.tweet_length
  FROM polarity p JOIN tokens t ON t.row_id = p.row_id AND t.is_tag
)"""
