"""Text and embedding groups against brute force."""

import itertools
import random

import numpy as np
import pytest

from tickwatch.llm import embeddings, ngram_join
from tickwatch.llm.components import components
from tickwatch.llm.shingles import shingle_set


def grouped(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def made_up_texts(seed):
    """Copies with a few changed words, shared passages, short and blank texts."""
    draw = random.Random(seed)
    word = lambda: "w%d" % draw.randrange(5000)
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "one", "One", "one two", "one two three four five", "a b c d e f g", "a b c d e f g h"]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([8, 12, 20, 60, 150]))]
        for _ in range(draw.randint(1, 8)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy + passage * (draw.random() < 0.3)))
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("rows_per_region", [4, 1024])
def test_text_groups_equal_brute_force(docs, monkeypatch, rows_per_region):
    monkeypatch.setattr(ngram_join, "REGION_ROWS", rows_per_region)
    rows = made_up_texts(rows_per_region)
    sets = {i: set(shingle_set(t, 4).tolist()) for i, t in rows}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]]
    want = grouped(sets, linked)
    got = ngram_join.similar_text_groups(docs(rows), 4, 85, 100).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert len(set(want.values())) < len(want)


def test_large_groups_of_drifting_copies_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "REGION_ROWS", 24)
    draw, rows = random.Random(12), []
    for group in range(2):
        text = ["w%d" % draw.randrange(5000) for _ in range(70)]
        for k in range(300):
            text = list(text)
            text[draw.randrange(70)] = "x%d" % draw.randrange(5000)
            rows.append((1000 * group + k, " ".join(text)))
    draw.shuffle(rows)
    sets = {i: set(shingle_set(t, 4).tolist()) for i, t in rows}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = ngram_join.similar_text_groups(docs(rows), 4, 85, 100).collect()
    assert {r.doc_id: r.component_id for r in got} == grouped(sets, linked)


@pytest.mark.parametrize("bridge,closed", [(False, set()), (True, {2, 3, 4})])
def test_documents_are_closed_only_when_connected_to_those_closed_before(spark, bridge, closed):
    """Document 1 was closed before and is no pivot; 2 is the main pivot of its region."""
    cells = [(7, 1, True, 4, False), (7, 2, False, 2, True), (7, 3, False, 2, True), (7, 4, False, 4, True),
             (7, 4, False, 2, True), (7, 5, True, 2, bridge)]
    rows = spark.createDataFrame(cells, "region long, doc_id long, closed boolean, pivot long, linked boolean")
    assert {r.doc_id for r in ngram_join._closed_documents(rows).collect()} == closed | ({5} if bridge else set())


def test_bucket_counts_keep_linked_sets_and_part_unrelated_ones():
    draw = np.random.default_rng(8)
    numbers = lambda n: draw.integers(0, 1 << 63, n, dtype=np.uint64)
    sets = []
    for size in (1, 2, 7, 8, 60, 250, 258, 3000):
        base, other = numbers(size), numbers(size)
        sets += [base, other, np.append(base, numbers(size // 6)), base[size // 8:], np.append(base[:size * 11 // 12], numbers(size // 12))]
    sets = sorted((np.unique(s) for s in sets), key=len)
    sizes = np.array([len(s) for s in sets])
    near = ngram_join._plausible(sizes, [ngram_join._bucket_counts(s) for s in sets], 85, 100)
    linked = 0
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 85 * (sizes[a] + sizes[b] - both):
            linked += 1
            assert near[a, b] and near[b, a]
        elif sizes[a] >= 200 and not both:
            assert not near[a, b]
    assert linked > 10


def test_linked_sets_share_a_signature():
    draw = np.random.default_rng(5)
    for _ in range(3000):
        n = int(draw.integers(1, 90))
        a = draw.integers(0, 1 << 63, n).astype(np.uint64)
        lose, gain = draw.integers(0, 1 + n * 15 // 100, 2)
        b = np.unique(np.append(a[lose:], draw.integers(0, 1 << 63, gain).astype(np.uint64)))
        a = np.unique(a)
        both = len(np.intersect1d(a, b))
        if 100 * both >= 85 * (len(a) + len(b) - both) and not np.array_equal(a, b):
            assert np.intersect1d(ngram_join._signatures(a, 85, 100), ngram_join._signatures(b, 85, 100)).size


def test_odd_rows_and_clashing_columns(docs, spark):
    rows = docs([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (5, "A B c d e")]).withColumnRenamed("lang", "region")
    got = {(r.doc_id, r.component_id) for r in ngram_join.similar_text_groups(rows).collect()}
    assert got == {(None, None), (3, 3), (5, 3)}
    assert ngram_join.similar_text_groups(docs([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(70, 60), (60, None), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 60: 60, 70: 60}


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    draw = np.random.default_rng(1)
    base = draw.standard_normal((12, 24))
    rows = [(k, (base[k % 12] + draw.standard_normal(24) * draw.choice([0.1, 0.3, 0.45])).tolist(), k % 12 % 2)
            for k in range(90)]
    odd = [(100, None, 0), (101, [0.0] * 24, 0), (102, [float("nan")] + [1.0] * 23, 0), (103, rows[0][1], None),
           (104, [None] + [1.0] * 23, 1), (105, [2 * x for x in rows[0][1]], 0)]
    unit = {i: (np.array(v) / np.linalg.norm(v), c) for i, v, c in rows + odd[-1:]}
    linked = [(a, b) for a, b in itertools.combinations(unit, 2)
              if unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.93]
    want = grouped([r[0] for r in rows + odd], linked)
    got = embeddings.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.component_id for r in got} == want
    assert {r.vec_id: r.n_links for r in got} == {i: sum(i in pair for pair in linked) for i in want}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and linked


def test_sets_are_grouped_by_rare_shingles_if_linked_and_not_if_they_share_a_passage(spark):
    draw = np.random.default_rng(3)
    numbers = lambda n: draw.integers(0, 1 << 32, n, dtype=np.uint64).astype(np.uint32)
    passage, base = numbers(60), numbers(100)
    sets = [np.append(passage, numbers(40)) for _ in range(200)]
    sets += [np.append(base[draw.permutation(100)[:100 - k]], numbers(draw.integers(0, 14))) for k in draw.integers(0, 14, 100)]
    rows = [(7, i, np.unique(s).view(np.int32).tolist()) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "region long, doc_id long, shingles array<int>")
    groups = {}
    for r in ngram_join._rare_groups(members.drop("shingles"), members.drop("region"), 80, 100).collect():
        groups.setdefault(r.doc_id, set()).add(r.region)
    linked = [(a, b) for a, b in itertools.combinations(range(300), 2)
              if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert len(linked) > 1000 and all(groups[a] & groups[b] for a, b in linked)
    assert not set(range(200)) & set(groups)
