"""Column expressions for the raw tweet format, hashtags and tokens.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay in the JVM and inside whole-stage codegen
(the higher-order ``filter``/``aggregate`` calls are the only interpreted
parts). Patterns are parameters with defaults that follow the job's rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that count as whitespace: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Field separator of a raw dump line: the eight characters , ' ; ',
FIELD_SEPARATOR = ", ' ; ',"

# Body of a hashtag: one or more '#' then one or more of A-Z a-z 0-9 _ -.
TAG_BODY = "#+[A-Za-z0-9_-]+"

# A hashtag occurrence starts the text or follows one whitespace character;
# group 1 is the tag without the whitespace.
HASHTAG_PATTERN = f"(?:^|{WHITESPACE_CLASS})({TAG_BODY})"

# A text carries a hashtag when such a start is followed by one tag character.
HAS_HASHTAG_PATTERN = f"(?:^|{WHITESPACE_CLASS})#+[A-Za-z0-9_-]"

# A token is a tag token when it begins like a hashtag; its tail may be anything.
TAG_TOKEN_PATTERN = "^#+[A-Za-z0-9_-]"

# The declared-language field of a well-formed line: a space, u', the code, '.
LANG_FIELD_PATTERN = "^ u'([^']+)'\\z"

# The post id and creation time fields of a well-formed line: a space and digits; a space, 'time').
POST_ID_FIELD_PATTERN = "^ ([0-9]+)\\z"
CREATED_FIELD_PATTERN = "^ '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})'\\)\\z"

# Count lines: split on runs of whitespace; a count is plain ASCII digits.
WHITESPACE_RUN = f"{WHITESPACE_CLASS}+"
DIGITS_PATTERN = "^[0-9]+\\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(value: Column | str) -> Column:
    """Remove exactly one trailing carriage return, if there is one."""
    v = col_of(value)
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def split_fields(value: Column | str, separator: str = FIELD_SEPARATOR) -> Column:
    """Split a raw line on the literal separator, keeping empty trailing fields."""
    return F.split(col_of(value), _regex_quote(separator), -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a split line, null when it does not exist."""
    return F.get(fields, index)


def unwrap_text(field0: Column) -> Column:
    """The tweet text: field 0 without its first two and its last character."""
    return field0.substr(F.lit(3), F.length(field0) - 3)


def quoted_field_value(fld: Column) -> Column:
    """Inner characters of a `` u'...'`` field, or null when it has another shape."""
    return F.when(fld.rlike(LANG_FIELD_PATTERN), F.regexp_extract(fld, LANG_FIELD_PATTERN, 1))


def post_id(fld: Column) -> Column:
    """The id in a `` 123`` field, or null when it has another shape or overflows a bigint."""
    return F.regexp_extract(fld, POST_ID_FIELD_PATTERN, 1).try_cast("bigint")


def created_at(fld: Column) -> Column:
    """The zone-less time in a `` '2024-05-01 10:00:00')`` field, or null when it names none."""
    return F.regexp_extract(fld, CREATED_FIELD_PATTERN, 1).try_cast("timestamp_ntz")


def has_hashtag(text: Column | str, pattern: str = HAS_HASHTAG_PATTERN) -> Column:
    return col_of(text).rlike(pattern)


def extract_hashtags(text: Column | str, pattern: str = HASHTAG_PATTERN) -> Column:
    """All hashtag occurrences of a text, left to right, repeats included."""
    return F.regexp_extract_all(col_of(text), F.lit(pattern), 1)


def leading_tag(token: Column | str) -> Column:
    """Longest prefix of a token that is a whole hashtag (``#sol!`` gives ``#sol``)."""
    return F.regexp_extract(col_of(token), f"^({TAG_BODY})", 1)


def tokenize(text: Column | str) -> Column:
    """Split on single whitespace characters and drop the empty pieces."""
    return F.array_remove(F.split(col_of(text), WHITESPACE_RUN, -1), "")


def is_tag_token(token: Column) -> Column:
    return token.rlike(TAG_TOKEN_PATTERN)


def tag_tokens(tokens: Column | str) -> Column:
    """Tokens, in order and with repeats, that begin like a hashtag."""
    return F.filter(col_of(tokens), is_tag_token)


def word_tokens(tokens: Column | str) -> Column:
    """Tokens that are not tag tokens; these are the ones the word lists score."""
    return F.filter(col_of(tokens), lambda t: ~is_tag_token(t))


def stored_length(text: Column | str, offset: int = 1) -> Column:
    """Code-point length of the stored line: the text plus its leading tab."""
    return (F.length(col_of(text)) + F.lit(offset)).cast("int")


def stored_text(value: Column | str) -> Column:
    """The text of a stored cleaned line: the line without the one tab that starts it."""
    line = strip_trailing_cr(value)
    return F.when(line.startswith("\t"), line.substr(F.lit(2), F.length(line))).otherwise(line)


def second_char(tag: Column | str) -> Column:
    return F.lower(col_of(tag).substr(2, 1))


def alpha_bucket(tag: Column | str) -> Column:
    """Three alphabetical buckets by the character after the first ``#``.

    Up to ``g`` is bucket 0, up to ``p`` bucket 1, the rest bucket 2, so digits
    and the symbols ``#``, ``-`` and ``_`` all land in bucket 0.
    """
    c = second_char(tag)
    return F.when(c <= F.lit("g"), 0).when(c <= F.lit("p"), 1).otherwise(2).cast("int")


def modulo_bucket(tag: Column | str, k: int) -> Column:
    """``(code point of the second character - 32) mod k``, non-negative."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    c = col_of(tag).substr(2, 1)
    return F.when(c == "", F.lit(0)).otherwise(F.pmod(F.ascii(c) - 32, F.lit(k))).cast("int")


def export_bucket(tag: Column | str, k: int) -> Column:
    """The bucket the count export uses: alphabetical for k = 3, else modulo."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    return alpha_bucket(tag) if k == 3 else modulo_bucket(tag, k)


def parse_count_fields(value: Column | str) -> Column:
    """Fields of a stored count line, after trimming, split on whitespace runs."""
    v = strip_trailing_cr(value)
    trimmed = F.regexp_replace(v, f"\\A{WHITESPACE_RUN}|{WHITESPACE_RUN}\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE_RUN, -1)
    )


def digits_to_long(s: Column) -> Column:
    """A string of ASCII digits as a bigint, null when it is not one or overflows."""
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast("bigint"))


def _regex_quote(s: str) -> str:
    special = set("\\.[]{}()*+?^$|")
    return "".join("\\" + ch if ch in special else ch for ch in s)
