"""Small made-up corpora for the tests."""

import random

SYLLABLES = "ba ko mi ru te sa lo ne vi du".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def frame(spark, texts, **columns):
    """A table ``documents`` with one row for each text; extra columns hold one value each."""
    rows = [(i, text, "src0", "en", *columns.values()) for i, text in enumerate(texts)]
    extra = "".join(f", `{name}` string" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, lang string{extra}")
