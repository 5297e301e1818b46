"""Counts that describe a text, and the features that quality models use."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.texts import labelled_texts, per_text

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks",
)
_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = b".,;:!?"

# What quality models see of the counts, as SQL over their names. None of them
# moves with a text's length alone, so long clean texts look like short ones.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "line_length": "ln(1 + n_words / greatest(n_lines, 1))",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "marks": "n_marks / greatest(n_words, 1)",
}


def counts_of(text: str | None) -> dict[str, int]:
    """The counts of a whole text; a null text has the counts of an empty one.

    ``n_repeat_words`` counts the words that lie in a window of three words
    which the text holds more than once. ``n_dup_lines`` counts lines with a
    word that equal an earlier line.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    among = lambda kinds: len(raw) - len(raw.translate(None, kinds))
    return dict(zip(COUNTS, (
        len(words), len(text or "") - among(_SPACES), among(_SYMBOLS), len(lines) - len(set(lines)), _repeated(words),
        len(lines), among(_UPPER), among(b"0123456789"), among(_MARKS),
    )))


def _repeated(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        if seen[window] > 1:
            inside[i:i + 3] = b"\1\1\1"
    return sum(inside)


def text_counts(text: Column | str) -> Column:
    """A struct of the counts of each text."""
    kind = pa.struct([(name, pa.int64()) for name in COUNTS])
    return per_text(lambda: counts_of, f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>", kind)(text)


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``limit`` labelled documents, in order of their ids."""
    sample = labelled_texts(docs, labels, label, limit).select("doc_id", "label", text_counts("text").alias("counts"))
    rows = sample.select("doc_id", "label", "counts.*").selectExpr("doc_id", "label", *FEATURES.values()).toPandas()
    rows = rows.sort_values(list(rows.columns)).to_numpy(dtype=float)
    return rows[:, 2:], rows[:, 1]


def is_poor(n_words: Column, n_repeat_words: Column) -> Column:
    """True for texts under 50 words and those of which repetition makes up more than half."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)
