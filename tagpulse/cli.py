"""Command line for the batch jobs over folders of text lines.

    python -m tagpulse.cli clean IN OUT
    python -m tagpulse.cli trending IN OUT [--k 3]
    python -m tagpulse.cli topn N IN OUT
    python -m tagpulse.cli sentiment NEGATIVE POSITIVE IN OUT
    python -m tagpulse.cli pipeline IN K N NEGATIVE POSITIVE CLEANED TOPICS TOP SENTIMENT

``IN`` of ``clean`` and ``pipeline`` is a folder of raw dump lines; ``trending``
and ``sentiment`` read cleaned ``<TAB>text`` lines; ``topn`` reads stored
``tag<TAB>n`` count lines. Every output folder is replaced.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import hashtags as H
from tagpulse.operators import parsing
from tagpulse.operators import sentiment as S
from tagpulse.operators import stored
from tagpulse.plans.pipeline import run_pipeline
from tagpulse.session import build_session
from tagpulse.sinks.text import read_cleaned, write_bucketed, write_cleaned, write_tsv
from tagpulse.sources.text_files import read_lines
from tagpulse.sources.word_lists import load_word_list_files


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="tagpulse")
    sub = p.add_subparsers(dest="cmd", required=True)
    c = sub.add_parser("clean")
    c.add_argument("input")
    c.add_argument("output")
    c.add_argument("--lang", default="es")
    t = sub.add_parser("trending")
    t.add_argument("input")
    t.add_argument("output")
    t.add_argument("--k", type=int, default=3)
    n = sub.add_parser("topn")
    n.add_argument("n", type=int)
    n.add_argument("input")
    n.add_argument("output")
    s = sub.add_parser("sentiment")
    for a in ("negative", "positive", "input", "output"):
        s.add_argument(a)
    j = sub.add_parser("pipeline")
    j.add_argument("input")
    j.add_argument("k", type=int)
    j.add_argument("n", type=int)
    for a in ("negative", "positive", "cleaned", "topics", "top", "sentiment"):
        j.add_argument(a)
    return p.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """One command in a session that stays open."""
    if args.cmd == "clean":
        write_cleaned(parsing.clean_tweets(read_lines(spark, args.input), lang=args.lang, keep=()), args.output)
    elif args.cmd == "trending":
        counts = H.count_hashtags(H.hashtags_of(read_cleaned(spark, args.input)))
        write_bucketed(H.with_bucket(counts, args.k), args.output)
    elif args.cmd == "topn":
        totals = stored.consolidate_counts(read_lines(spark, args.input))
        write_tsv(H.top_n(totals.select("hashtag", "n"), args.n).coalesce(1), args.output, "hashtag", "n")
    elif args.cmd == "sentiment":
        scorer = S.WordScorer(load_word_list_files(spark, args.positive, args.negative))
        texts = stored.cleaned_file_texts(read_lines(spark, args.input))
        scores = S.hashtag_sentiment(texts, scorer, length=F.col("line_length"))
        write_tsv(scores, args.output, "hashtag", "sentiment", sort_by="hashtag")
    elif args.cmd == "pipeline":
        words = load_word_list_files(spark, args.positive, args.negative)
        out = {"cleaned": args.cleaned, "topics": args.topics, "top": args.top, "sentiment": args.sentiment}
        run_pipeline(spark, read_lines(spark, args.input), words, out, k=args.k, n=args.n)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    spark = build_session()
    try:
        run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
