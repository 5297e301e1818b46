"""Parsing, cleaning and quarantining raw tweet dump lines.

A raw line is a Python 2 tuple ``repr`` whose fields are separated by
``, ' ; ',``: field 0 is the text wrapped as ``('...'``, field 1 the user and
field 2 the declared language. Escapes are never decoded. All three steps are
narrow projections and filters: they add no shuffle and fuse into one stage
with the Parquet scan, which receives only the columns they touch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import text as T

# Quarantine reasons, in the order they are tested.
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
SHORT_TEXT_FIELD = "short_text_field"
BAD_LANG_FIELD = "bad_lang_field"


def _fields(value: Column) -> Column:
    return T.split_fields(T.strip_trailing_cr(value))


def parse_columns(value: Column | str = "value") -> dict[str, Column]:
    """``user``, ``lang`` and ``text`` of a raw line, case kept (lang lower-cased).

    ``text`` is null for a null value, fewer than three fields, or a field 0
    under three characters; ``user`` and ``lang`` are null unless their field
    has the `` u'...'`` shape.
    """
    v = T.col_of(value)
    fields = _fields(v)
    f0 = T.field(fields, 0)
    ok = v.isNotNull() & (F.size(fields) >= 3) & (F.length(f0) >= 3)
    return {
        "user": T.quoted_field_value(T.field(fields, 1)),
        "lang": F.lower(T.quoted_field_value(T.field(fields, 2))),
        "text": F.when(ok, T.unwrap_text(f0)),
    }


def parse_raw_lines(df: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per raw line: the ``keep`` columns plus user, lang and text."""
    cols = parse_columns("value")
    return df.select(*keep, cols["user"].alias("user"), cols["lang"].alias("lang"), cols["text"].alias("text"))


def quarantine_reason(value: Column | str = "value") -> Column:
    """Why a raw line cannot be parsed, or null when it can."""
    v = T.col_of(value)
    fields = _fields(v)
    f2 = T.field(fields, 2)
    return (
        F.when(v.isNull(), F.lit(NULL_VALUE))
        .when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.length(T.field(fields, 0)) < 3, F.lit(SHORT_TEXT_FIELD))
        .when(~f2.rlike(T.LANG_FIELD_PATTERN), F.lit(BAD_LANG_FIELD))
    )


def quarantine_malformed(df: DataFrame, keep: Sequence[str] = ("line_id", "dump_file")) -> DataFrame:
    """Rows that fail parsing, each with its first failing reason."""
    return df.select(*keep, quarantine_reason("value").alias("reason")).where(F.col("reason").isNotNull())


def _text_of(fields: Column, lang: str) -> Column:
    """The text of a lower-cased, split line in the declared language, else null."""
    f0 = T.field(fields, 0)
    return F.when((T.field(fields, 2) == f" u'{lang}'") & (F.length(f0) >= 3), T.unwrap_text(f0))


def is_kept(value: Column | str = "value", lang: str = "es") -> Column:
    """True where ``clean_tweets`` keeps a raw line."""
    return F.coalesce(T.has_hashtag(_text_of(_fields(F.lower(T.col_of(value))), lang)), F.lit(False))


def clean_tweets(df: DataFrame, lang: str = "es", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Lower-case tweets of one declared language that carry a hashtag.

    The whole line is lower-cased, so the language test and the text see the
    same case. A line is kept when field 2 is exactly `` u'<lang>'``, field 0
    has at least three characters and the text carries a hashtag. Every input
    row counts, so replayed and repeated lines stay; the result has the
    ``keep`` columns and ``text``.
    """
    # A plain search drops most lines of other languages before any is split.
    lines = df.where(F.col("value").isNotNull() & F.lower("value").contains(f" u'{lang}'"))
    fields = lines.select(*keep, _fields(F.lower("value")).alias("fields"))
    # An outer explode works out its argument once; a filter on a projection would repeat it.
    texts = fields.select(*keep, F.explode_outer(F.array(_text_of(F.col("fields"), lang))).alias("text"))
    return texts.where(T.has_hashtag("text"))
