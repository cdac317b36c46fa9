"""Classifiers on held-out rows that the tests make up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tickwatch.llm import html_extract, quality, toxicity
from tickwatch.llm.html_blocks import blocks
from tickwatch.llm.labelled import ranking_quality


def sentence(draw, *more):
    return " ".join([draw.choice(["the", "road", "house", "green", "walks", "river", "light"]) for _ in range(9)] + list(more))


@pytest.fixture(scope="module")
def toxic_rows():
    """Made-up texts in which insults and mentions of one group come together too often."""
    draw = random.Random(2)
    rows = []
    for k in range(600):
        insult, group = k % 3 == 0, draw.random() < (0.8 if k % 3 == 0 else 0.05)
        rows.append((sentence(draw, *["foolhead"] * (insult and draw.random() < 0.9), *["muslims"] * group), int(insult)))
    return rows


def test_neutral_mentions_of_groups_are_not_toxic(spark, toxic_rows):
    df = spark.createDataFrame(toxic_rows, "text string, label int")
    plain, fair = toxicity.fit(df, fairness=0.0), toxicity.fit(df, fairness=20.0)
    texts = spark.createDataFrame([("the muslims walk home",), ("you foolhead",), ("",), (None,)], "text string")
    before, after = ([r.score for r in toxicity.score(texts, m).collect()] for m in (plain, fair))
    assert before[0] > 0.5 > after[0]
    assert after[1] > 0.5 > after[2] == after[3]


def test_one_label_gives_a_constant_score(spark):
    model = toxicity.fit(spark.createDataFrame([("a b", 0), ("c", 0)], "text string, label int"))
    assert model.weights == {} and toxicity.score(spark.createDataFrame([("x",)], "text string"), model).first().score < 0.5


def test_quality_ranks_held_out_texts(spark):
    draw = random.Random(4)
    good = lambda: ". ".join(sentence(draw).capitalize() for _ in range(6)) + "."
    bad = lambda: draw.choice([good().upper().replace(" ", "!! "), " ".join(["again"] * 50), good().replace(" ", "*** ")])
    rows = [(good(), 1) if k % 3 else (bad(), 0) for k in range(400)]
    model = quality.fit(spark.createDataFrame(rows[:300], "text string, label int"))
    got = quality.score(spark.createDataFrame(rows[300:] + [(None, 0), ("", 0)], "text string, label int"), model).collect()
    assert ranking_quality(np.array([r.label for r in got[:-2]]), np.array([r.score for r in got[:-2]])) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_every_labelled_text_counts_in_quality(spark, monkeypatch):
    monkeypatch.setattr(quality, "PAIRED_AT_ONCE", 100)
    base = np.random.default_rng(3).random((900, 16))  # made-up measures
    rows = lambda x: spark.createDataFrame([(r.tolist(), int(k % 3 > 0)) for k, r in enumerate(x)], "measures array<double>, label int")
    model = quality.fit_preferences(rows(base))
    assert np.allclose(model.centre, base.mean(0)) and np.allclose(model.scale, base.std(0) + 1e-6)
    assert np.mean(quality.strengths(base, model) < model.threshold) == pytest.approx(1 / 3, abs=0.01)
    paired = quality._pairs([pa.record_batch({"measures": pa.array(list(base), pa.list_(pa.float64())),
                                              "label": pa.array([int(k % 3 > 0) for k in range(900)], pa.int32())})])
    (pairs,) = paired
    assert {tuple(r) for c in ("better", "worse") for r in pairs.column(c).to_pylist()} == {tuple(r) for r in base.tolist()}


def test_blocks_of_broken_pages():
    page = "<p>a<b>b</b>&amp;c<p>d<br>e<script>x<p>y</script><!-- <p>no --><a href='1>2'>f</a>"
    assert [b.text for b in blocks(page)] == ["ab&c", "d", "e", "f"]
    assert blocks(None) == blocks("") == blocks("<div") [:0] == []


def test_long_pages_are_classified_like_short_ones_in_bounded_batches(monkeypatch):
    draw = np.random.default_rng(6)
    net = html_extract.train([], [], 0)
    pages = [draw.random((n, html_extract.INPUT), np.float32) for n in (3, 0, 20_000, 1, 700, 40)]
    stacked, stack = [], html_extract._stack

    def watched(own):
        stacked.append(len(own) * max(map(len, own)))
        return stack(own)

    monkeypatch.setattr(html_extract, "_stack", watched)
    together = html_extract.classify(pages, net)
    assert max(stacked) == 20_000 and sorted(stacked)[-2] <= html_extract.BLOCKS_AT_ONCE
    for page, chance in zip(pages, together):
        assert np.allclose(chance, html_extract.classify([page], net)[0], atol=1e-5) and len(chance) == len(page)


def test_every_repeated_triple_of_words_counts():
    words = [f"w{k}" for k in range(12)]
    assert quality.measures(" ".join(words))[-1] == quality.measures("a b")[-1] == 0
    assert quality.measures(" ".join([*words, *words[1:4]]))[-1] == pytest.approx(1 / 13)


def test_pages_in_unseen_layouts(spark):
    draw = random.Random(8)
    body = lambda text: f"<html><body><nav><a href=/>Home</a></nav><article><h1>{text}</h1><p>{text}</p></article><footer>x</footer>"
    pages = spark.createDataFrame([(k, "u", body(sentence(draw))) for k in range(40)] + [(90, None, None), (91, "u", "")],
                                  "page_id long, url string, html string")
    net = html_extract.fit(pages, layouts=500)
    own = "<div class=site-menu><a>All</a></div><div class=main-content><h1>Title</h1><p>A tale of the river.</p></div>"
    more = spark.createDataFrame([(92, "u", own + "<div id=comments><p>Nice text, thank you all.</p></div>")], pages.schema)
    got = {r.page_id: r for r in html_extract.extract(pages.union(more), net).collect()}
    assert got[92].text == "Title A tale of the river." and got[92].n_chars == 26
    assert got[90].text == got[91].text == "" and got[90].n_chars == 0
