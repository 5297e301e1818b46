"""Writers and readers: text round trips, bucket folders, sequence files, the full run."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tagpulse.operators import hashtags as H
from tagpulse.plans import common, incremental, pipeline, sentiment, stored, trends
from tagpulse.session import RECOMMENDED_CONF
from tagpulse.sinks import tables as keyed
from tagpulse.sinks.sequence import read_counts_sequence_file, write_counts_sequence_file
from tagpulse.sinks.text import read_cleaned, read_tsv_counts, write_bucketed, write_cleaned
from tagpulse.sources.word_lists import WordListError


def test_cleaned_roundtrip_keeps_odd_characters(spark, tmp_path):
    # Made-up texts with a carriage return, a tab, quotes and backslashes inside.
    texts = ["a\rb #x", "tab\there #y", "quote ' \" and \\ #z", "  spaces #w  ", "#only"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for codec in (None, "deflate"):
        path = str(tmp_path / f"c-{codec}")
        write_cleaned(df, path, compression=codec)
        back = sorted(r.text for r in read_cleaned(spark, path).collect())
        assert back == sorted(texts)


def test_bucket_folders_hold_sorted_lines(spark, sf001, tmp_path):
    counts = trends.trending_topics(spark, sf001)
    path = str(tmp_path / "topics")
    write_bucketed(H.with_bucket(counts, 3), path)
    dirs = sorted(d for d in os.listdir(path) if d.startswith("bucket="))
    assert dirs == ["bucket=0", "bucket=1", "bucket=2"]
    for d in dirs:
        tags = []
        for f in sorted(os.listdir(os.path.join(path, d))):
            if f.startswith("part-"):
                with open(os.path.join(path, d, f), encoding="utf-8") as fh:
                    tags += [line.split("\t")[0] for line in fh.read().splitlines()]
        assert tags == sorted(tags, key=lambda t: t.encode("utf-8"))
    back = read_tsv_counts(spark, path).select("hashtag", "n")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))


def test_full_run_writes_four_outputs(spark, sf001, tmp_path):
    root = str(tmp_path / "run")
    top = pipeline.full_hashtag_run(spark, sf001, out_root=root)
    assert_same(top, sf001, trends.TOP_N_HASHTAGS_SQL, ordered=True)
    cleaned = read_cleaned(spark, os.path.join(root, "cleaned"))
    assert cleaned.count() == common.cleaned(spark, sf001).count()
    assert any(f.endswith(".deflate") for f in os.listdir(os.path.join(root, "cleaned")))
    lines = spark.read.text(os.path.join(root, "top")).collect()
    assert [tuple(l.value.split("\t")) for l in lines] == [(r.hashtag, str(r.n)) for r in top.collect()]
    sent = spark.read.text(os.path.join(root, "sentiment")).select(F.split("value", "\t").alias("f"))
    got = {r.f[0]: float(r.f[1]) for r in sent.collect()}
    want = {r.hashtag: r.sentiment for r in sentiment.hashtag_sentiment(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-12 + 1e-9 * abs(want[k]) for k in want)


def test_full_run_fails_without_word_list(spark, sf001, tmp_path):
    with pytest.raises(WordListError):
        pipeline.full_hashtag_run(spark, sf001, negative_file="missing.txt", out_root=str(tmp_path / "x"))


def test_export_lines_parse_back(spark, sf001, tmp_path):
    lines = sentiment.export_sentiment_tsv(spark, sf001, str(tmp_path / "tsv"))
    want = {r.hashtag: r.sentiment for r in sentiment.hashtag_sentiment(spark, sf001).collect()}
    got = {}
    for r in lines.collect():
        tag, score = r.line.split("\t")
        got[tag] = float(score)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-12 for k in want)


def test_contribution_table_upsert_is_idempotent(spark, tmp_path):
    t = keyed.ContributionTable(spark, str(tmp_path / "t"), ["hashtag"], ["n"])
    t.upsert(spark.createDataFrame([("#a", 1), ("#b", 2)], "hashtag string, n bigint"), "stored")
    inc = spark.createDataFrame([("#b", 5), ("#c", 1)], "hashtag string, n bigint")
    t.upsert(inc, "run-1")
    once = sorted(map(tuple, t.totals().collect()))
    t.upsert(inc, "run-1")
    assert sorted(map(tuple, t.totals().collect())) == once == [("#a", 1), ("#b", 7), ("#c", 1)]


def test_empty_contribution_clears_the_earlier_one(spark, tmp_path):
    t = keyed.ContributionTable(spark, str(tmp_path / "t"), ["hashtag"], ["n"])
    rows = spark.createDataFrame([("#a", 1)], "hashtag string, n bigint")
    t.upsert(rows, "one")
    t.upsert(rows, "two")
    t.upsert(rows.limit(0), "two")
    assert [tuple(r) for r in t.totals().collect()] == [("#a", 1)]


def test_merges_of_two_dumps_add_up(spark, sf0001, tmp_path):
    total = lambda df: df.agg(F.sum("n")).first()[0]
    path = str(tmp_path / "totals")
    dump = total(trends.trending_topics(spark, sf0001))
    base = total(stored.consolidated_counts(spark, sf0001))
    with pytest.raises(ValueError):
        incremental.merge_hashtag_counts(spark, sf0001, table_path=path)
    for name, expected in (("monday", base + dump), ("tuesday", base + 2 * dump), ("tuesday", base + 2 * dump)):
        assert total(incremental.merge_hashtag_counts(spark, sf0001, table_path=path, increment_id=name)) == expected


def test_counts_by_dump_file_rerun_replaces_one_file(spark, sf001, tmp_path):
    path = str(tmp_path / "by_file")
    trends.run_counts_by_dump_file(spark, sf001, path)
    before = sorted(map(tuple, trends.read_counts_by_dump_file(spark, path).collect()))
    assert before == sorted(map(tuple, trends.counts_by_dump_file(spark, sf001).collect()))
    one = before[0][0]
    trends.run_counts_by_dump_file(spark, sf001, path, dump_files=[one])
    assert sorted(map(tuple, trends.read_counts_by_dump_file(spark, path).collect())) == before


def test_reprocessed_file_without_tags_loses_its_counts(spark, tmp_path):
    line = "('hola #uno', ' ; ', u'ana', ' ; ', u'es', ' ; ', 1, ' ; ', '2024-05-01')"  # made up for the test
    schema = "line_id long, dump_file string, landed_at timestamp_ntz, value string"
    path = str(tmp_path / "by_file")
    for name, value in (("first", line), ("second", line.replace("#", ""))):
        rows = [(1, "a.txt", None, value), (2, "b.txt", None, line)]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "tweet_lines.parquet"))
        trends.run_counts_by_dump_file(spark, str(tmp_path / name), path, dump_files=["a.txt", "b.txt"][: 2 if name == "first" else 1])
    assert [tuple(r) for r in trends.read_counts_by_dump_file(spark, path).collect()] == [("b.txt", "#uno", 1)]


def test_fewer_buckets_leave_no_old_folder(spark, sf0001, tmp_path):
    root = str(tmp_path / "run")
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, RECOMMENDED_CONF[mode])
    try:
        pipeline.full_hashtag_run(spark, sf0001, k=5, out_root=root)
        top = [r.hashtag for r in pipeline.full_hashtag_run(spark, sf0001, k=3, out_root=root).collect()]
    finally:
        spark.conf.set(mode, before)
    assert sorted(d for d in os.listdir(os.path.join(root, "topics")) if d.startswith("bucket=")) == ["bucket=0", "bucket=1", "bucket=2"]
    assert len(top) == len(set(top))


def test_sequence_files_hold_small_and_large_counts_and_are_replaced(spark, tmp_path):
    path = str(tmp_path / "seq")
    for rows in ([("#a", 1), ("#b", 3_000_000_000)], [("#c", 2)]):
        write_counts_sequence_file(spark.createDataFrame(rows, "hashtag string, n bigint").coalesce(1), path)
        assert [tuple(r) for r in read_counts_sequence_file(spark, path).collect()] == rows


def test_count_line_jobs_write_their_tables(spark, sf001, tmp_path):
    for job, name in ((stored.validate_count_lines, "bad"), (stored.consolidate_count_files, "totals")):
        path = str(tmp_path / name)
        assert job(spark, sf001, path).count() == spark.read.parquet(path).count() > 0


def test_word_lists_are_read_anew(spark, sf0001, tmp_path):
    base = sf0001
    scores = lambda: {r.hashtag: r.sentiment for r in sentiment.hashtag_sentiment(spark, base).collect()}
    before = scores()
    words = spark.read.parquet(os.path.join(sf0001, "word_lines.parquet"))
    spark.read.parquet(os.path.join(sf0001, "tweet_lines.parquet")).write.parquet(str(tmp_path / "edited" / "tweet_lines.parquet"))
    base = str(tmp_path / "edited")
    swapped = F.when(F.col("list_file") == "positive_words_es.txt", "negative_words_es.txt").otherwise("positive_words_es.txt")
    words.withColumn("list_file", swapped).write.parquet(os.path.join(base, "word_lines.parquet"))
    assert scores() != before
    words.where("list_file <> 'negative_words_es.txt'").write.mode("overwrite").parquet(os.path.join(base, "word_lines.parquet"))
    with pytest.raises(WordListError):
        scores()
