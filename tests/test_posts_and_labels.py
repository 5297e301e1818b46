"""Posts, lateness, learned labels and topics on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from tagpulse.plans import graph, labels, posts, stored
from tagpulse.sinks.tables import LatestValueTable

# All tweets, users and labels below are made up for the tests.


def line(text, post_id="7", created="2024-05-01 10:00:00", user="ana", lang="es"):
    return f"('{text}', ' ; ', u'{user}', ' ; ', u'{lang}', ' ; ', {post_id}, ' ; ', '{created}')"


def tweet_lines(spark, path, rows):
    """Write (line_id, dump_file, landed_at, value) rows as the dump table of ``path``."""
    df = spark.createDataFrame(rows, "line_id long, dump_file string, landed string, value string")
    df = df.select("line_id", "dump_file", F.col("landed").cast("timestamp_ntz").alias("landed_at"), "value")
    df.write.parquet(f"{path}/tweet_lines.parquet")
    return str(path)


def test_lags_are_floored_and_percentiles_exact(spark, tmp_path):
    landed = ["2024-05-01 09:59:59.5", *[f"2024-05-01 10:00:{i:02d}" for i in range(1, 4)], None]
    rows = [(i, "a", t, line("#x")) for i, t in enumerate(landed)]
    rows += [(8, "b", landed[1], line("#x", created="2024-02-30 10:00:00")), (9, "b", landed[1], None)]
    got = {tuple(r) for r in posts.dump_file_lateness(spark, tweet_lines(spark, tmp_path, rows)).collect()}
    assert got == {("a", 4, -1, 1, 3, 3), ("b", 0, None, None, None, None)}


def test_a_post_keeps_its_first_landed_line(spark, tmp_path):
    late, early = "2024-05-03 00:00:00", "2024-05-02 00:00:00"
    rows = [
        (1, "a", None, line("legacy")), (2, "a", late, line("late")), (4, "a", early, line("tie")), (3, "a", early, line("first") + "\r"),
        (3, "a", early, line("first") + "\r"), (5, "a", early, line("too large", post_id="9" * 19)), (6, "a", early, line("x") + ", ' ; ', 1"),
        (7, "a", early, line("", post_id="8", user="b c")),
    ]
    base = tweet_lines(spark, tmp_path, rows)
    day = dt.datetime(2024, 5, 2)
    want = {(7, dt.datetime(2024, 5, 1, 10), "ana", "es", "first", day, 4), (8, dt.datetime(2024, 5, 1, 10), "b c", "es", "", day, 1)}
    for _ in range(2):
        assert {tuple(r) for r in posts.post_table(spark, base, f"{tmp_path}/posts").collect()} == want


def test_runs_that_cannot_be_compared_are_listed(spark, tmp_path):
    def write(name, rows):
        spark.createDataFrame(rows, "part_file string, line_no int, value string").write.parquet(f"{tmp_path}/{name}.parquet")

    write("cleaned_lines", [("cleaned-1/p", 1, "\t#a #a #b"), ("cleaned-2/p", 1, "\t#a"), ("other/p", 1, "#a")])
    write("count_lines", [("topics-1/p", 1, "\t#a\t1"), ("topics-1/q", 1, "#a 1"), ("topics-1/q", 2, "#c 4"), ("topics-3/p", 1, "bad")])
    got = stored.reconcile_stored_counts(spark, str(tmp_path), f"{tmp_path}/unchecked")
    assert {tuple(r) for r in got.collect()} == {("1", "#b", 0, 1), ("1", "#c", 4, 0)}
    unchecked = spark.read.parquet(f"{tmp_path}/unchecked").collect()
    assert {(r.run, r.has_tweets, r.has_counts) for r in unchecked} == {("2", True, False), ("3", False, True)}


def test_classifier_learns_words_that_no_list_holds(spark, tmp_path):
    words = {1: "genial feliz", 0: "mesa silla", -1: "horror triste"}
    rows = [(i, "a", "2024-05-01 11:00:00", line(f"#dia {words[i % 3 - 1]} n{i}", post_id=str(i))) for i in range(120)]
    base = tweet_lines(spark, tmp_path, [*rows, (999, "a", None, line("#x", lang="en"))])
    spark.createDataFrame([("positive_words_es.txt", 1, "bueno"), ("negative_words_es.txt", 1, "malo")],
                          "list_file string, line_no int, value string").write.parquet(f"{base}/word_lines.parquet")
    judged = spark.range(120).selectExpr("id AS label_id", "id AS line_id", "'ann_01' AS annotator", "int(id % 3 - 1) AS label",
                                         "TIMESTAMP_NTZ'2024-05-02 00:00:00' AS labeled_at")
    judged.write.parquet(f"{base}/post_labels.parquet")
    model = f"{base}/model"
    predicted = {r.line_id: r.predicted for r in labels.train_post_sentiment_classifier(spark, base, model).collect()}
    assert predicted == {i: i % 3 - 1 for i in range(120)}
    assert tuple(labels.sentiment_classifier_report(spark, base).first()) == (24, 1.0, 8 / 24)
    # Every label has as many tweets of nearly one length; the saved model is used as it is.
    want = sum((i % 3 - 1) / (len(f"#dia {words[i % 3 - 1]} n{i}") + 1) for i in range(120))
    got = labels.learned_hashtag_sentiment(spark, base, model).collect()
    assert [r.hashtag for r in got] == ["#dia"] and abs(got[0].sentiment - want) < 1e-9


def test_classifier_is_fitted_on_stored_texts_in_few_partitions(spark, tmp_path, monkeypatch):
    base = tweet_lines(spark, tmp_path, [(i, "a", None, line(f"#dia n{i}")) for i in range(200)])
    spark.range(200).selectExpr("id AS label_id", "id AS line_id", "'ann_01' AS annotator", "int(id % 3 - 1) AS label",
                                "TIMESTAMP_NTZ'2024-05-02 00:00:00' AS labeled_at").write.parquet(f"{base}/post_labels.parquet")
    pipeline, fitted = labels._classifier_pipeline(), []

    class Watched:
        def fit(self, train):
            fitted.append((train.count(), train.inputFiles(), train.rdd.getNumPartitions()))
            return pipeline.fit(train)

    monkeypatch.setattr(labels, "_classifier_pipeline", Watched)
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        labels.train_sentiment_model(spark, base)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    [(rows, files_read, partitions)] = fitted
    assert rows == 160 and files_read == [] and partitions <= spark.sparkContext.defaultParallelism


def test_topics_split_tags_that_are_never_used_together(spark, tmp_path):
    rows = [(i, "a", None, line(" ".join(f"#{side}{(i + k) % 5}" for k in range(3)))) for i in range(60) for side in "xy"]
    found = graph.hashtag_topic_clusters(spark, tweet_lines(spark, tmp_path, rows), topics=2, rank=4).collect()
    topics = {side: {r.topic for r in found if r.hashtag[1] == side} for side in "xy"}
    assert len(found) == 10 and len(topics["x"]) == len(topics["y"]) == 1 and topics["x"] != topics["y"]


def test_latest_values_outlive_the_batches_before_a_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LatestValueTable, "SNAPSHOT_EVERY", 3)
    table = LatestValueTable(spark, str(tmp_path / "t"), ["k"], ["v"])
    for batch in [0, 1, 2, 3, 3, 4]:
        table.upsert(spark.createDataFrame([(batch, batch), (9, batch)], "k long, v long"), batch)
    want = {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 9: 4}
    assert {r.k: r.v for r in table.current().collect()} == want
    recent = spark.read.parquet(str(tmp_path / "t")).where("batch_id >= 3")
    assert {r.k for r in recent.collect()} == set(want)
