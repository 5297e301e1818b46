"""Personal data, mixing, packing and token counts against plain references."""

import os
import random
import re
from functools import partial

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tagpulse.llm import mixing, packing, pii, token_counts
from texts_for_tests import frame, sentence

# All personal data below is made up for the tests.
DISGUISED = [
    ("mail bob.x (at) example (dot) com now", "email", "bob.x (at) example (dot) com"),
    ("write to ann at mail dot example dot org please", "email", "ann at mail dot example dot org"),
    ("ask ｊｏｅ@ехаmple.com", "email", "ｊｏｅ@ехаmple.com"),
    ("plus four nine one seven two three four five six seven eight", "phone", "plus four nine one seven two three four five six seven eight"),
    ("card " + "four " + "one " * 15 + "ends", "card", "four " + "one " * 14 + "one"),
    ("é host one nine two dot one six eight dot zero dot one", "ip", "one nine two dot one six eight dot zero dot one"),
    ("İstanbul: mail bob.x (at) example (dot) com now", "email", "bob.x (at) example (dot) com"),
    ("mail anna@firma (punkt) de", "email", "anna@firma (punkt) de"),
    ("mail anna ( @ ) firma.de", "email", "anna ( @ ) firma.de"),
    ("mail anna@firma  ( . )  de", "email", "anna@firma  ( . )  de"),
    ("call +49 171 five five five 1234 now", "phone", "+49 171 five five five 1234"),
    ("call +4917155 three four now", "phone", "+4917155 three four"),
    ("host 10 dot zero dot zero dot one", "ip", "10 dot zero dot zero dot one"),
    ("port 80, 10.0 dot zero dot one", "ip", "10.0 dot zero dot one"),
]


@pytest.mark.parametrize("text, kind, found", DISGUISED)
def test_disguised_data_maps_back_to_its_characters(text, kind, found):
    assert [(s.kind, text[s.start:s.end], s.disguised) for s in pii.spans_of(text)] == [(kind, found, True)]


def test_plain_data_equals_simple_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    }
    rng = random.Random(8)
    for _ in range(2000):
        text = "".join(rng.choices(["1", "23", "@", ".", "a", "-", " ", "b.c", "4.5.6.7", "300"], k=40))
        got = pii.plain_spans(text)
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, text) if kind == "email" or all(int(p) <= 255 for p in m[0].split("."))]
            assert [(s.start, s.end) for s in got if s.kind == kind] == want


def test_addresses_disguised_in_part_are_redacted_whole():
    assert pii.redacted("to john dot doe@example.com") == "to [EMAIL]"
    assert pii.redacted("to bob@example.com (dot) uk") == "to [EMAIL]"
    # Long runs of figures take time in proportion to their length.
    assert pii.redacted("300." * 100_000) == "300." * 100_000


def test_ordinary_words_stay_and_redaction_covers_overlaps():
    assert pii.spans_of("look at example.com or meet one at two, the dot is small") == []
    # The number is both a phone number and a card number.
    assert pii.redacted("a@b.co, +4222222222222.") == "[EMAIL], [PHONE]."
    assert pii.redacted(None) is None and pii.redacted("") == ""


def test_seats_follow_the_highest_quotients():
    rng = np.random.default_rng(9)
    for _ in range(50):
        claims = rng.integers(0, 60, 6).astype(float)
        most = rng.integers(0, 15, 6)
        seats = int(rng.integers(0, 50))
        want = np.zeros(6, dtype=int)
        for _ in range(seats):
            quotient = np.where((want < most) & (claims > 0), claims / (2 * want + 1), 0)
            if quotient.max() > 0:
                want[np.argmax(quotient)] += 1
        got = mixing.apportion(claims, seats, most)
        assert got.sum() == want.sum() and np.allclose(np.sort(claims / (2 * got + 1)), np.sort(claims / (2 * want + 1)))


def test_mix_meets_targets_and_repeats_no_document_more_than_twice(spark):
    rng = random.Random(10)
    texts = [None, "", "  lead", *[sentence(rng, rng.randint(1, 90)) for _ in range(400)]]
    docs = frame(spark, texts, size="clash", shard="clash").withColumn(
        "source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), (F.col("doc_id") % 5 % 3).cast("string")))
    )
    rows = mixing.mixed(docs, mixing.n_words(docs["text"])).selectExpr(
        "row.source", "row.doc_id", "size", "target", "aggregate(parts, 0L, (a, p) -> a + p.words) taken"
    ).toPandas()
    assert len(rows) == len(texts) and (rows.taken <= 2 * rows["size"]).all()
    for _, group in rows.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.max()) <= 0.1 * group.target.max()
    mixed = mixing.to_target_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.n_words("text"))).first()[0] == rows.taken.sum()


def test_source_without_words_keeps_its_weight(spark):
    rows = [(i, source, None if source == "b" else "word " * 50) for i, source in enumerate("abc" * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mixed(docs, mixing.n_words(docs["text"]), share=1.0).select("row.source", "target").distinct().collect()
    assert {r.source: round(r.target) for r in got} == {"a": 1200, "b": 0, "c": 800}


def test_every_document_of_a_source_has_the_same_target(spark, tmp_path):
    rows = [(i, f"s{i % 4}", None if i % 3 == 0 else "word " * (i % 50)) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.document_mix(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    source = got.doc_id % 4
    assert (got.groupby(source)[["source_size", "target"]].nunique() == 1).all().all()
    assert (got.source_size == got.groupby(source)["size"].transform("sum")).all() and len(got) == 300


def test_excess_over_twice_a_source_goes_to_the_others():
    assert mixing.targets(np.array([10, 100, 100]), np.array([3.0, 1.0, 2.0]), 210).tolist() == pytest.approx([20, 190 / 3, 380 / 3])


def test_tokens_equal_the_tokenizer_file():
    encode = partial(packing.byte_bpe(packing.read_ranks(), packing.SPECIAL).encode, allowed_special="all")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(11)
    for _ in range(500):
        text = "".join(rng.choices([" ", "  ", "\n", "ab", "c.", "é", "12", "'s", " ", "漢字", " word"], k=25))
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_token_without_gaps(spark):
    rng = random.Random(12)
    texts = [None, "", *[sentence(rng, rng.randint(1, 60)) for _ in range(300)], sentence(rng, 3000)]
    ranks = packing.read_ranks()
    pieces = packing.packed(packing.tokenized(frame(spark, texts, offset="clash"), ranks, length=128), length=128).toPandas()
    encode = packing.byte_bpe(ranks).encode_ordinary
    for doc_id, group in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(group.ids), dtype="<u4").tolist()
        assert ids == [*encode(texts[doc_id] or ""), packing.END_ID]
        assert (group.length.iloc[1:] == 128).all() and group.start.tolist() == (group.length.cumsum() - group.length).tolist()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 128
    assert pieces.sequence_id.nunique() <= 1.03 * pieces.length.sum() / 128 + 8


def test_tightest_open_sequence_is_found():
    rng = random.Random(13)
    free, plain = packing.OpenSequences(100), []
    for number in range(3000):
        if rng.random() < 0.5:
            plain.append(space := rng.randint(1, 100))
            free.add(space, number)
        else:
            size = rng.randint(1, 100)
            want = min((s for s in plain if s >= size), default=None)
            got = free.take(size)
            assert (got and got[0]) == want
            if want:
                plain.remove(want)


def test_token_counts_equal_a_search_over_each_word():
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -3.0, "ab": -2.5, "b": -3.0, "▁ab": -6.0, "ba": -1.0, "c": -2.0}
    counter = token_counts.PieceCounter(pieces)

    def best(word):
        if not word:
            return 0.0, 0
        cuts = [(pieces[word[:n]], 1, word[n:]) for n in range(1, len(word) + 1) if word[:n] in pieces]
        cuts = cuts or [(token_counts.BYTE_SCORE * len(word[0].encode()), len(word[0].encode()), word[1:])]
        return max((s + best(rest)[0], n + best(rest)[1]) for s, n, rest in cuts)

    words = ["abba", "ab", "abc", "a", "cab", "é", "bé", "bab"]
    assert counter.count([" ".join(words), None, "", "ab ab"]) == [sum(best("▁" + w)[1] for w in words), 0, 0, 2 * best("▁ab")[1]]


def test_token_counts_come_close_to_the_vocabulary_s_own_tokenizer():
    counter = token_counts.PieceCounter(token_counts.read_pieces())
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "The trains leave early in the morning, and most people read the news on the way to work."
    assert abs(counter.count([text])[0] - len(own.encode(text))) <= 2
