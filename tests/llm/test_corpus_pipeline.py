"""The whole pipeline on a small table. All documents are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_each_stage_catches_its_own_and_leaves_the_rest(spark, scratch):
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    clean = {i: say(120) for i in range(40)}
    item, passage = say(30), say(60)
    docs = dict(clean) | {50: f"{say(20)} idiot {say(9)} moron stupid", 51: clean[3], 52: clean[4] + " end",
                          60: f"{say(40)} {passage} {say(40)}", 61: f"{say(50)} {passage} {say(30)}",
                          70: f"{say(30)} {item[5:]} {say(40)}", 80: None, 81: ""}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{scratch}/labels.parquet")

    table, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, scratch).checkpoint()
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r["doc_id"]: r["text"] for r in table.collect()})
    assert docs.keys() - left[0].keys() == {50}
    assert left[0].keys() - left[1].keys() == {51, 52}
    assert left[2].keys() == left[1].keys() and {i for i in left[1] if left[1][i] != left[2][i]} == {60, 61}
    assert all(passage not in left[2][i] and len(left[2][i]) < len(docs[i]) - 240 for i in (60, 61))
    assert left[2].keys() - left[3].keys() == {70}
    assert all(left[3][i] == t for i, t in clean.items())

    corpus = corpus_pipeline.run(spark, scratch)
    assert corpus.count() > len(clean) and {r["doc_id"] for r in corpus.collect()} <= left[3].keys()


def test_a_short_answer_alone_is_no_leak(spark, scratch):
    items = [(1, "Paris"), (2, "which of the old towns lies by the sea"), (3, "a b c d e f g h i j k")]
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    docs = [(1, "we went to Paris in May, and Paris was warm"), (2, f"quiz: {items[1][1]}? Paris!"), (3, "so b c d e f g h i j k"), (4, None)]
    left = corpus_pipeline.reject_benchmark_leaks(spark, spark.createDataFrame(docs, "doc_id BIGINT, text STRING"), scratch)
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 4]
