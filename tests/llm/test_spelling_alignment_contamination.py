"""Spelling variants, token alignment and test-set passages against brute force."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tagpulse.llm import alignment, contamination, packing, spelling
from tagpulse.llm.texts import tokenizer_file
from texts_for_tests import frame, sentence


def _brute_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_variants(counts, ratio=2):
    near = {w: [v for v in counts if _brute_near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= ratio * counts[w]}
    found = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None)
    return found


@pytest.mark.parametrize("most_blocks", [1 << 22, 32])
def test_variants_equal_brute_force(spark, monkeypatch, most_blocks):
    # Few blocks split the vocabulary over several sets of filters.
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)
    rng = random.Random(1)
    counts = {"".join(rng.choices("abcé", k=rng.randint(2, 6))): rng.randint(1, 40) for _ in range(400)}
    counts |= {"aaaaaaaa": 1, "aaaaaaab": 2, "aaaaaabb": 4, "aaaaabbb": 8, "aaaabbbb": 16, "aaabbbbb": 32, "漢字": 5, "漢": 50}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in got} == _brute_variants(counts) and len(got) == len(counts)


def test_vocabulary_counts_letter_runs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    texts = [None, "", "Été-ÉTÉ été", "ab12AB…ab ab", "x" * 40_000, "漢字 ÿÿ"]
    docs = frame(spark, texts, word="clash", n="clash")
    got = {r.word: r.n for r in spelling.vocabulary(docs, least_length=2, least_count=1).collect()}
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    want = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) > 1)
    assert got == dict(want)
    assert spelling.variants(spelling.vocabulary(docs.limit(0))).count() == 0


def _files():
    return packing.read_ranks(), tokenizer_file("piece_bpe_32k.model")


def _brute_alignment(texts):
    """Groups and links of whole texts, each token pair compared."""
    from sentencepiece import SentencePieceProcessor

    ranks, model = _files()
    (encode, left), (_, right) = alignment.byte_level(ranks), alignment.pieces(model)
    own = SentencePieceProcessor(model_proto=model)
    found = []
    for text in texts:
        ids = (encode([f" {text}"])[0], own.encode(text)) if text else ([], [])
        spans = []
        for side, tokens in zip(ids, (left, right)):
            at, rows = 0, []
            for i in side:
                rows.append((i, at, at := at + len(tokens[i])))
            spans.append(rows)
        if any(b"".join(t[i] for i in side) != f" {text}".encode() for side, t in zip(ids, (left, right))):
            found.append(([], [], [], []))
            continue
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [tuple([i for i, a, b in rows if start <= a < end] for rows in spans) for start, end in zip([0, *ends], ends)]
        links = [(i, j) for i, a, b in spans[0] for j, c, d in spans[1] if a < d and c < b]
        found.append((*ids, groups, links))
    return found


def test_alignment_equals_whole_texts_compared_token_by_token(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 200)
    rng = random.Random(2)
    odd = [" ", "  ", "\n", "\t", " \n ", "a", "Été", "it's", "漢字", "🙂", "12", "x.y,", "\x1c", " ", "　", "\r\n", "don't", "()"]
    texts = [None, "", " ", "  a ", "a▁b", "<|endoftext|> </s>", "\0", "ab" * 3000, sentence(rng, 50), sentence(rng, 50)]
    texts += ["".join(rng.choices(odd, k=rng.randint(1, 30))) for _ in range(300)]
    want = _brute_alignment(texts)
    docs_with = Counter(pair for *_, links in want for pair in set(links))
    best = {}
    for (a, _), n in docs_with.items():
        best[a] = max(n, best.get(a, 0))
    got = alignment.aligned(frame(spark, texts, block="clash", links="clash").repartition(3), *_files()).collect()
    assert len(got) == len(texts)
    for r in got:
        a, b, groups, links = want[r.doc_id]
        listed = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links)), texts[r.doc_id]
        assert r.groups_sha256 == (sha256(listed.encode()).hexdigest() if a else "")
        assert r.count_sum == sum(docs_with[p] for p in links)
        assert r.n_best == sum(docs_with[p] == best[p[0]] for p in links)


def _brute_passages(texts, items, width, slop):
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    found = []
    for text in texts:
        words, hit, ids, near = split(text), set(), set(), set()
        for item, passage in items:
            test = split(passage)
            for w in [test[i:i + width] for i in range(max(1, len(test) - width + 1))] if test and item is not None else []:
                for s in range(-slop, len(words) + slop):
                    if words[max(s, 0):s + len(w)] == w and s >= 0:
                        hit |= set(range(s, s + len(w)))
                        ids.add(str(item))
                    if all(w[i] in words[max(0, s + i - slop):max(0, s + i + slop + 1)] for i in range(len(w))):
                        near.add(str(item))
        found.append((len(words), sorted(hit), sorted(ids), sorted(near)))
    return found


@pytest.mark.parametrize("block", [1 << 21, 3])
def test_passages_equal_brute_force(spark, monkeypatch, block):
    # Small blocks split the test items over several searches.
    for name, size in (("SEGMENT", 150), ("STARTS", 50), ("BLOCK", block)):
        monkeypatch.setattr(contamination, name, size)
    rng = random.Random(3)
    words = ["a", "a", "a", "B", "c", "d1", "é", "漢", "x-y", "\n"]
    texts = [None, "", "...", *[" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)], "a " * 2000]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 7)))) for i in range(12)]
    items += [(3, "B c d1 é"), (20, None), (21, ""), (22, "zz"), (None, "a a a a"), (10, texts[5])]
    tests = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, texts, terms="clash", segment="clash").repartition(2)
    got = contamination.search(contamination.index(docs), tests, width=4, slop=1).collect()
    assert len(got) == len(texts)
    want = _brute_passages(texts, items, 4, 1)
    for r in got:
        hit = [i for s in r.spans for i in range(s.start, s.end)]
        assert (r.n_words, hit, sorted(r["items"]), sorted(r.near_items)) == want[r.doc_id], texts[r.doc_id]


def test_empty_tables_have_no_passages(spark):
    docs = frame(spark, ["a b c"])
    tests = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert contamination.search(contamination.index(docs.limit(0)), tests).count() == 0
    assert contamination.search(contamination.index(docs), tests.limit(0)).first()["items"] == []
    assert alignment.aligned(docs.limit(0), *_files()).count() == 0
