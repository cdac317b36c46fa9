"""Rearranged texts against cuts found by matching every unit of a text."""

import hashlib
import random
import re

from tickwatch.llm import fill_in_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(doc, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc, len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    form, out = (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20
                 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    return doc, len(units), form, len(prefix), len(middle), out


def made_up_text(draw):
    pieces = ["word", "Two words", "é", "日本", "<", "<P", "S>", "\n", " ", "\0", "🙂", "x" * 50, "1.5"]
    passage = "".join(draw.choices(pieces, k=300))
    return "".join(draw.choice([passage[:draw.randrange(900)], draw.choice(pieces) * draw.randrange(9)])
                   for _ in range(draw.randrange(8)))


def test_cuts_and_restored_texts(docs):
    draw = random.Random(4)
    shared = made_up_text(draw) * 9
    rows = [(k, draw.choice(["", shared, shared[7:]]) + made_up_text(draw)) for k in range(400)]
    rows += [(None, "a b c"), (1, None), (2, ""), (3, "has <M> inside"), (4, "a" * 300_000), (4, "ab " * 90_000), rows[5]]
    df = fill_in_middle.rearranged(docs(rows))
    form = df["form"]
    got = df.withColumn("text", fill_in_middle.restored(df["output"], form)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((expected(*r) for r in rows), key=key)
    assert sorted((r.text for r in got)) == sorted(t or "" for _, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearranged(docs([])).collect() == []


def test_equal_passages_are_cut_alike():
    import numpy as np

    draw = random.Random(5)
    passage = " ".join("w%d" % draw.randrange(999) for _ in range(5000)).encode()
    own = set(fill_in_middle.chunk_ends(np.frombuffer(passage, np.uint8)).tolist())
    moved = {e - 31 for e in fill_in_middle.chunk_ends(np.frombuffer(b"x" * 31 + passage, np.uint8)).tolist()}
    assert len(own) > 10 and {e for e in own if e > 16} == {e for e in moved if e > 16}
