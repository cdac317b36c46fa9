"""Decontamination, mixing, sharding, token counts, URLs and the pipeline on made-up rows."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tickwatch.llm import decontaminate, mixing, sharding, url_filter, wordpieces


def words(draw, n):
    return " ".join("v%d" % draw.randrange(9000) for _ in range(n))


def test_items_are_found_whole_changed_and_short(docs, spark):
    draw = random.Random(1)
    item, long = words(draw, 30), words(draw, 120)
    changed = long.split()
    changed[50] = "other"
    items = spark.createDataFrame([(1, item), (2, long), (3, "tiny item"), (4, None), (5, "")], "item_id long, text string")
    rows = docs([(1, words(draw, 500) + " " + item.upper() + "\n" + words(draw, 90)), (2, " ".join(changed)), (3, words(draw, 800)),
                 (4, "a tiny item b"), (5, None), (6, ""), (7, " ".join(item.split()[:15]))])
    got = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_matches(rows, items).collect()}
    assert set(got) == {(1, 1), (2, 2), (4, 3)}
    assert got[1, 1].first_word == 500 and got[1, 1].similarity == 1 > got[2, 2].similarity > 0.8
    assert [r.doc_id for r in decontaminate.without_benchmark(rows, items).orderBy("doc_id").collect()] == [3, 5, 6, 7]


def test_documents_shorter_than_an_item_are_compared_whole(docs, spark):
    item = words(random.Random(2), 38)
    own = item.split()
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = docs([(1, " ".join(own[:37])), (2, " ".join(own[5:])), (3, " ".join(own[:25])), (4, own[0])])
    got = {r.doc_id: (r.similarity, r.first_word, r.n_words) for r in decontaminate.benchmark_matches(rows, items).collect()}
    assert got == {1: (pytest.approx(33 / 34), 0, 38), 2: (pytest.approx(29 / 34), 0, 38)}
    assert {r.doc_id for r in decontaminate.without_benchmark(rows, items).collect()} == {3, 4}


def test_copies_at_the_least_similarity_are_all_found():
    draw = random.Random(1)
    texts = [words(draw, draw.randint(20, 60)) for _ in range(300)]
    items = decontaminate.prepare(list(enumerate(texts)))
    for k, text in enumerate(texts):
        own = text.split()
        cut = (len(own) - 4) // 9  # of n shingles n - cut are shared, and n + cut are in either
        assert k in decontaminate.find_items(" ".join(own[cut:]) + " " + words(draw, 30), items), k


@pytest.mark.parametrize("root", [8, 512])
def test_mix_meets_targets_with_whole_copies(spark, monkeypatch, root):
    monkeypatch.setattr(mixing, "ROOT", root)
    draw = random.Random(3)
    rows = [(k, draw.choice(["a", "b", "c", None]), draw.choice([0, 1, 5, 20, 300])) for k in range(900)] + [(7, "d", 10)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(df).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, n) for i, _, n in rows)
    assert all(r.taken == 0 if not r.size else r.taken % r.size == 0 and r.taken <= 3 * r.size for r in got)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= (20 if root == 512 else 300)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(df.repartition(5)).collect()))
    assert mixing.mix(df.limit(0)).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    df = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3})


def test_shards_are_even_gapless_and_mostly_kept(docs, spark, tmp_path):
    draw = random.Random(5)
    rows = docs([(k, words(draw, draw.randint(1, 60))) for k in range(2000)] + [(2000, None), (2001, "")])
    first = sharding.slot_map(rows, 4, str(tmp_path))
    place = {r.doc_id: r.shard for r in sharding.in_shards(rows, first).collect()}
    load = [r[0] for r in first.groupBy("shard").sum("bytes").select("sum(bytes)").collect()]
    assert len(load) == 4 and max(load) - min(load) < 0.01 * max(load)
    more = sharding.in_shards(rows, sharding.slot_map(rows, 5, str(tmp_path))).collect()
    assert sharding.map_version(spark, str(tmp_path)) == 1
    moved = sum(len(r.text or "") + 1 for r in more if place[r.doc_id] != r.shard)
    assert 0 < moved < 0.22 * sum(load)  # a fifth must go to the new shard
    assert set(r.shard for r in more) == set(range(5))


def test_document_shards(docs, spark, tmp_path):
    docs([(k, "ä b" if k else None) for k in range(300)]).write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.document_shards(spark, str(tmp_path)).collect()
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert {(r.size, r.text_crc32) for r in got} == {(1, 0), (5, zlib.crc32("ä b".encode()))}


def test_token_counts_equal_greedy_matching(docs):
    draw = random.Random(9)
    pieces = {bytes(draw.choice(b" abc") for _ in range(draw.randint(1, 5))) for _ in range(60)} | {b" ", b"a", b"b"}

    def greedy(word):
        n = 0
        while word:
            size = max((k for k in range(1, len(word) + 1) if word[:k] in pieces), default=0)
            if not size:
                return 1
            word, n = word[size:], n + 1
        return n

    automaton = wordpieces.build(pieces)
    for _ in range(5000):
        word = b" " + bytes(draw.choice(b"abcd" if draw.random() < 0.1 else b"abc") for _ in range(draw.randint(1, 12)))
        assert wordpieces.count_pieces(word, automaton) == greedy(word), word
    got = wordpieces.token_counts(docs([(1, None), (2, ""), (3, "a b\na")]), [b" a", b" b"]).collect()
    assert [(r.n_tokens, r.n_words) for r in got] == [(0, 0), (0, 0), (3, 3)]


def test_urls_by_rule_and_by_template(spark):
    rules = {"com/a": "allow", "x.com/ab/": "block", "x.com/ok/": "allow"}
    urls = ["http://X.com/ab/1?q#f", "http://y.com/abc", "x.com/ab/1", None, "ftp://x.com", "http://notcom/a", "http://com/a"]
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id int, url string"), rules).orderBy("page_id").collect()]
    assert got == [("x.com", "/ab/1", "x.com/ab/", "block"), ("y.com", "/abc", "com/a", "allow"), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("x.com", "", None, "allow"), ("notcom", "/a", None, "allow"), ("com", "/a", "com/a", "allow")]
    bad = {f"h.com/spam/{k}/buy": "block" for k in range(10, 40)} | {f"h.com/news/{k}/read": "allow" for k in range(10, 40)}
    pages = [f"http://{r}" for r in bad] + ["http://h.com/spam/77/x", "http://h.com/news/77/x"]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(pages)), "page_id int, url string"), bad).collect()}
    assert (got[60], got[61]) == ("block", "allow")


@pytest.mark.parametrize("others", [0, 1])
def test_blocked_branches_do_not_speak_for_unlabelled_ones(spark, others):
    pages = ([f"http://h.com/de/a{k}" for k in range(8)] + ["http://h.com/fr/a"] * others
             + [f"http://h.com/{lang}/a{k}" for lang in ("en", "es", "7") for k in range(200)]
             + [f"http://i.com/fr/a{k}" for k in range(24)])
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id int, url string")).collect()
    assert len(got) == len(pages)
    assert {r.path for r in got if r.verdict == "block"} == {f"/de/a{k}" for k in range(8)}


def test_pipeline_stages(docs, spark, tmp_path):
    draw = random.Random(6)
    item = words(draw, 30)
    texts = [words(draw, 60) for _ in range(60)]
    rows = docs(list(enumerate(texts)) + [(100, texts[3]), (101, texts[4] + " " + item), (102, "nastyword " + words(draw, 50)), (103, None)])
    toxic = [(k, "nastyword " * (k % 2) + words(draw, 30), None, "s", 1) for k in range(200, 260)]
    rows = rows.union(spark.createDataFrame(toxic, rows.schema))
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(200, 260)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = rows
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == rows.columns, name
    kept = {r.doc_id for r in table.select("doc_id").collect()}
    assert not kept & {100, 101, 102, 201, 203} and set(range(60)) <= kept
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= len(kept)


def test_pipeline_stages_keep_rows_with_null_and_repeated_ids(docs, spark, tmp_path):
    draw = random.Random(7)
    text = [words(draw, 40) for _ in range(9)]
    rows = docs([(None, text[0]), (None, text[1]), (None, text[1]), (1, text[2]), (1, text[2]), (2, text[3]), (2, text[4]),
                 (3, text[4]), (None, text[5]), (4, text[5]), (5, text[6]), (6, text[7]), (7, text[8])])
    spark.createDataFrame([(1, text[8])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    want = [(None, text[0]), (None, text[1]), (1, text[2]), (2, text[3]), (2, text[4]), (4, text[5]), (5, text[6]), (6, text[7])]
    got = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text").collect()
    assert Counter(map(tuple, got)) == Counter(want)


def test_repeated_rows_are_mixed_one_by_one(docs):
    draw = random.Random(8)
    rows = docs([(k % 3 or None, words(draw, 10)) for k in range(30)] + [(1, "a b c")] * 5, source="a").union(
        docs([(k % 3 or None, words(draw, 10)) for k in range(50)], source="b"))
    sizes = rows.select("source", mixing.word_count(rows["text"]).alias("size"))
    for r in mixing.source_targets(sizes).collect():
        mixed = mixing.mixed_documents(rows).where(f"source = '{r.source}'")
        assert abs(sum(len(x.text.split()) for x in mixed.collect()) - r.target) <= 10


def test_pipeline_keeps_all_columns_and_without_labels_all_documents(docs, spark, tmp_path):
    draw = random.Random(9)
    rows = docs([(k, words(draw, 40)) for k in range(30)])
    for name in ("score", "_row", "row", "doc", "_key", "_size", "_nth", "_times", "label", "component_id", "place"):
        rows = rows.withColumn(name, rows["doc_id"] * 7)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(draw, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = rows
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == rows.columns, name
    assert sorted(map(str, table.collect())) == sorted(map(str, rows.collect()))
