"""Token files: exact round trips, places in the corpus, and the tokenizer's own ids."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwatch.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as rules:
        return rules.read()


def repetitive(draw, n):
    passage = [draw.randrange(50) for _ in range(40)]
    out = []
    while len(out) < n:
        out += draw.choice([passage, passage[draw.randrange(40):], [draw.randrange(50)], [7] * draw.randrange(30)])
    return np.array(out[:n], np.uint32)


@pytest.mark.parametrize("n", [0, 1, 2, 9, 500, 30_000])
def test_compressed_ids_come_back_whole_and_in_parts(n):
    draw = random.Random(n)
    ids = repetitive(draw, n)
    packed = token_files.compress(ids, 50)
    assert (token_files.expand(packed) == ids).all()
    assert len(packed.body) <= len(ids) and (n < 30_000 or len(packed.body) + 3 * len(packed.rules) < 0.5 * n)
    for _ in range(200):
        start, stop = sorted((draw.randrange(n + 1), draw.randrange(n + 1)))
        assert (token_files.expand(packed, start, stop) == ids[start:stop]).all(), (start, stop)


def test_words_encoded_once_give_the_ids_of_whole_texts(tokenizer):
    draw = random.Random(3)
    pieces = ["It's", "Hello", "world.", "naïve", "don't!?", "3.14", "日本語", "é", "İstanbul", "ΣΟΦΟΣ", "...", "a\x1cb",
              "<|endoftext|>", "x<|endoftext|>y", "🙂", "ﬁ", "'s", "U.S.", " ", "​", "word;", "A" * 200]
    own = Tokenizer.from_str(tokenizer)
    encode = token_files.encoder(tokenizer).encode
    for _ in range(500):
        text = "".join(draw.choice(pieces) + draw.choice([" ", "\n\t", "", "  "]) for _ in range(draw.randrange(12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, text


def test_words_of_latin_letters_skip_the_full_tokenizer_and_get_its_ids(tokenizer, monkeypatch):
    draw, words = random.Random(4), token_files.Encoder(tokenizer)
    own = Tokenizer.from_str(tokenizer)
    rows = [*token_files.LATIN] + ["".join(draw.choices(token_files.LATIN, k=draw.randrange(1, 9))) for _ in range(3000)]
    words.encode(". , ?!")
    monkeypatch.setattr(words, "whole", None)
    for word in rows:
        for text in (word, word + draw.choice([".", ",", "?!"])):
            assert np.frombuffer(words.encode(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, text


def test_files_hold_all_documents_in_order(docs, spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 400)
    draw = random.Random(8)
    rows = [(k, " ".join(draw.choices(["the", "river", "runs", "on", "Overhead"], k=draw.randrange(60)))) for k in range(300)]
    rows += [(None, "no id"), (301, None), (302, ""), (303, "long text " * 9000), (7, rows[7][1]), (7, "other")]
    path = f"{tmp_path}/ids"
    token_files.write_ids(docs(rows).repartition(7), tokenizer, path)
    got = sorted(token_files.read_ids(spark, path).collect(), key=lambda r: r.start)
    own, place = Tokenizer.from_str(tokenizer), 0
    want = sorted((-1 if d is None else d, own.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert [r.doc_id for r in got] == [None, *sorted(d for d, _ in rows if d is not None)]
    for r in got:
        assert r.start == place
        place += len(r.ids) // 4
    assert spark.read.parquet(path).count() > 5


def test_no_documents(docs, spark, tokenizer, tmp_path):
    token_files.write_ids(docs([]), tokenizer, f"{tmp_path}/none")
    assert token_files.read_ids(spark, f"{tmp_path}/none").collect() == []
