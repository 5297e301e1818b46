"""Token counts of texts under a unigram model of a piece vocabulary.

A text's tokens are the likeliest way to cut it into pieces. Forward scores
find that cut: the best score of each prefix of a word follows from those of
its shorter prefixes. The distinct words of many texts form a trie, and words
that begin alike share the scores of their common prefix. Walking the words in
sorted order visits the trie depth first, so only the current branch is held.
Each word end stores its number of tokens, and texts add these up.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tagpulse.llm.texts import per_texts, read_table

# Marks the beginning of a word in the vocabulary.
START = "▁"
CACHED_WORDS = 200_000
# What each byte adds to the score where no piece ends.
BYTE_SCORE = -20.0


@dataclass
class PieceCounter:
    """Counts tokens with ``pieces``, the log-probability of each piece."""

    pieces: dict[str, float]
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Every ending of a piece, so that the search for pieces before a position stops early.
        endings = {piece[i:]: -math.inf for piece in self.pieces for i in range(1, len(piece))}
        self._endings = endings | self.pieces

    def learn(self, words: set[str]) -> None:
        """Stores the token counts of words, walking their trie."""
        branch, best, tokens, endings = "", [0.0], [0], self._endings.get
        for plain in sorted(words):
            word = START + plain
            shared = len(commonprefix((branch, word)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top, count = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = endings(word[start:end])
                    if score is None:
                        break
                    if (total := best[start] + score) > top:
                        top, count = total, tokens[start] + 1
                if not count:
                    count = len(word[end - 1].encode("utf-8", "surrogatepass"))
                    top, count = best[end - 1] + BYTE_SCORE * count, tokens[end - 1] + count
                best.append(top)
                tokens.append(count)
            branch = word
            self.known[plain] = tokens[-1]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; 0 for a null text or one without words."""
        cut = [(text or "").split() for text in texts]
        new = set().union(*cut)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
        self.learn(new - self.known.keys())
        return [sum(map(self.known.__getitem__, words)) for words in cut]


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> dict[str, float]:
    """The pieces of a vocabulary file, which lists them from the most frequent on.

    Log-probabilities follow Zipf's law of the rank. The folder defaults to the
    environment variable TOKENIZER_DIR.
    """
    file = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    plain = [i for i in range(file.get_piece_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))]
    total = np.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {file.id_to_piece(i): float(-np.log(rank) - total) for rank, i in enumerate(plain, 1)}


def n_tokens(spark: SparkSession, text: Column | str, pieces: dict[str, float]) -> Column:
    """The number of tokens of each text."""
    shared = spark.sparkContext.broadcast(pieces)
    return per_texts(lambda: PieceCounter(shared.value).count, "bigint", pa.int64())(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return docs.select("doc_id", n_tokens(spark, "text", read_pieces()).alias("n_tokens"))
