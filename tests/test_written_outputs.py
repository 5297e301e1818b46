"""Every written output is read back and compared, and a second run replaces the first."""

import glob
import os

import pytest

from oracle import assert_same
from tagpulse import cli
from tagpulse.plans import cleaning, sentiment, trends
from tagpulse.sinks.text import read_cleaned, read_tsv_counts, write_lines
from tagpulse.sources import tables
from tagpulse.sources.word_lists import NEGATIVE_ES, POSITIVE_ES, WordListError


def command(spark, *argv):
    cli.run(spark, cli.arguments([str(a) for a in argv]))


def lines_of(path):
    """The lines of all part files, in the order of the files."""
    found = []
    for name in sorted(glob.glob(f"{path}/part-*")):
        with open(name, encoding="utf-8", newline="\n") as f:
            found += f.read().split("\n")[:-1]
    return found


def pairs(df):
    return sorted(map(tuple, df.select("hashtag", "n").collect()))


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """Raw lines and word lists as text folders, and the outputs of the four single commands."""
    root = tmp_path_factory.mktemp("commands")
    at = {name: os.path.join(root, name) for name in ("raw", "negative", "positive", "cleaned", "topics", "top", "sentiment")}
    write_lines(tables.tweet_lines(spark, sf0001).select("value").where("value IS NOT NULL"), at["raw"])
    words = tables.word_lines(spark, sf0001)
    for name, file in (("negative", NEGATIVE_ES), ("positive", POSITIVE_ES)):
        write_lines(words.where(words["list_file"] == file).select("value"), at[name])
    command(spark, "clean", at["raw"], at["cleaned"])
    command(spark, "trending", at["cleaned"], at["topics"], "--k", 4)
    command(spark, "topn", 20, at["topics"], at["top"])
    command(spark, "sentiment", at["negative"], at["positive"], at["cleaned"], at["sentiment"])
    return at


def assert_sentiment(spark, sf0001, path):
    got = [line.split("\t") for line in lines_of(path)]
    want = {r.hashtag: r.sentiment for r in sentiment.hashtag_sentiment(spark, sf0001).collect()}
    assert [tag for tag, _ in got] == sorted(want, key=lambda tag: tag.encode())
    assert all(float(score) == pytest.approx(want[tag], rel=1e-9, abs=1e-12) for tag, score in got)


def test_commands_write_what_the_jobs_return(spark, sf0001, folders):
    cleaned = [r.text for r in cleaning.clean_tweets(spark, sf0001).collect()]
    assert sorted(lines_of(folders["cleaned"])) == sorted(f"\t{text}" for text in cleaned)
    assert pairs(read_tsv_counts(spark, folders["topics"])) == pairs(trends.trending_topics(spark, sf0001))
    assert len(glob.glob(f"{folders['topics']}/bucket=*")) == 4
    assert lines_of(folders["top"]) == [f"{r.hashtag}\t{r.n}" for r in trends.top_n_hashtags(spark, sf0001).collect()]
    assert_sentiment(spark, sf0001, folders["sentiment"])


def test_pipeline_command_writes_the_outputs_of_the_single_commands(spark, sf0001, folders, tmp_path):
    out = [tmp_path / name for name in ("cleaned", "topics", "top", "sentiment")]
    for k, n in ((5, 7), (2, 20)):
        command(spark, "pipeline", folders["raw"], k, n, folders["negative"], folders["positive"], *out)
    assert read_cleaned(spark, str(out[0])).count() == len(lines_of(folders["cleaned"]))
    assert len(glob.glob(f"{out[1]}/bucket=*")) == 2
    assert pairs(read_tsv_counts(spark, str(out[1]))) == pairs(read_tsv_counts(spark, folders["topics"]))
    assert lines_of(out[2]) == lines_of(folders["top"])
    assert_sentiment(spark, sf0001, out[3])


def test_missing_word_list_leaves_outputs_alone(spark, folders, tmp_path):
    with pytest.raises(WordListError):
        command(spark, "sentiment", tmp_path / "none", folders["positive"], folders["cleaned"], folders["sentiment"])
    assert lines_of(folders["sentiment"])


def test_cleaning_writers_replace_an_earlier_run(spark, sf0001, tmp_path):
    cleaned, bad, once = (str(tmp_path / name) for name in ("cleaned", "bad", "once"))
    for lang in ("en", "es"):
        cleaning.run_clean(spark, sf0001, cleaned, lang=lang)
        cleaning.run_quarantine(spark, sf0001, bad)
        cleaning.run_dedupe(spark, sf0001, once)
    want = sorted(r.text for r in cleaning.clean_tweets(spark, sf0001).collect())
    assert sorted(r.text for r in read_cleaned(spark, cleaned).collect()) == want
    assert_same(spark.read.parquet(bad), sf0001, cleaning.QUARANTINE_MALFORMED_LINES_SQL, require_rows=False)
    assert_same(spark.read.parquet(once), sf0001, cleaning.DEDUPE_REPLAYED_LINES_SQL)


def test_counting_writers_replace_an_earlier_run(spark, sf0001, tmp_path):
    topics, top = str(tmp_path / "topics"), str(tmp_path / "top")
    for k, n in ((6, 3), (3, 10)):
        trends.run_trending(spark, sf0001, topics, k=k, compression="deflate")
        trends.run_top_n(spark, sf0001, top, n=n)
    assert len(glob.glob(f"{topics}/bucket=*")) == 3
    assert pairs(read_tsv_counts(spark, topics)) == pairs(trends.trending_topics(spark, sf0001))
    assert lines_of(top) == [f"{r.hashtag}\t{r.n}" for r in trends.top_n_hashtags(spark, sf0001, 10).collect()]
