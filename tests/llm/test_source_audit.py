"""The source audit against the same figures worked out term by term with whole numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tickwatch.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "lang string, source string, text string, value int"


def lower(term):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in term)


def expected(rows, least, top):
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text, _ in rows:
        terms = [lower(t) for t in TERM.findall(text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def share(own):
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 1) // total for t in kept}

        whole = share(sum(sources.values(), Counter()))
        p = {s: share(own) for s, own in sources.items()}
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - whole[t]) ** 2 // whole[t], t) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(found)
                        if part == "pair" or k < top]
    return sorted(out)


def made_up_rows(seed, n=300):
    draw = random.Random(seed)
    words = ["Über", "über", "a", "A", "b7c", "naïve", "x" * 40, "日本", "it's", "É"] + ["w" + chr(97 + k) for k in range(20)]
    rows = [(draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s1", "s2", "ü", None]),
             draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randrange(12))), 1) for _ in range(n)]
    return rows + [("en", "only", None, 1), ("fr", "s1", "rare", 1), ("fr", "s2", "", 1), rows[0], rows[0]]


@pytest.mark.parametrize("block,cells", [(250_000, 2_000_000), (7, 10)])
def test_divergences_equal_those_of_every_term(spark, monkeypatch, block, cells):
    monkeypatch.setattr(source_audit, "CELLS", cells)
    rows = made_up_rows(block)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, source_audit.divergences(df, top=4).collect()))
    assert got == expected(rows, 3, 4)
    assert [r for r in got if r[0] == "fr"] == [("fr", "s1", "pair", "s2", 0, 1), ("fr", "s2", "pair", "s1", 0, 1)]


def test_small_blocks_give_sorted_runs_with_the_same_sums(spark, monkeypatch):
    import pyarrow as pa

    rows = made_up_rows(3)
    batch = pa.record_batch({c: pa.array([r[k] for r in rows], pa.string()) for k, c in enumerate(["lang", "source", "text"])})

    def sums(size):
        monkeypatch.setattr(source_audit, "BLOCK_POSTINGS", size)
        found, total = list(source_audit.runs([batch])), Counter()
        for run in found:
            keys = list(zip(*(run[c].to_pylist() for c in ("lang", "term", "source"))))
            assert keys == sorted(keys)
            for key, count, docs in zip(keys, run["count"].to_pylist(), run["docs"].to_pylist()):
                total[key] += count * 1000 + docs
        return len(found), total

    (many, small), (one, large) = sums(7), sums(10 ** 9)
    assert many > 10 > one == 1 and small == large


def test_terms_that_span_batches_are_merged():
    import pyarrow as pa

    rows = made_up_rows(5)
    batch = pa.record_batch({c: pa.array([r[k] for r in rows], pa.string()) for k, c in enumerate(["lang", "source", "text"])})
    half = [run for part in (batch.slice(0, 150), batch.slice(150)) for run in source_audit.runs([part])]
    ordered = pa.Table.from_batches(half).sort_by(source_audit.KEYS).combine_chunks()
    whole, small = ([r for out in source_audit.merged(ordered.to_batches(max_chunksize=size), 3) for r in out.to_pylist()]
                    for size in (10 ** 6, 3))
    assert whole == small and len({(r["lang"], r["term"]) for r in whole}) == len(whole)


def test_no_documents(spark):
    assert source_audit.divergences(spark.createDataFrame([], SCHEMA)).collect() == []
