"""Main text of web pages: a recurrent network labels every block in its page's context.

A bidirectional LSTM reads the blocks of a page in order, each as a hashed vector of its
tag path and its words, and decides for each whether it belongs to the article.  It is
trained on pages that are put together from the table's own text in many known layouts, so
the label of every block is known.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import table
from tickwatch.llm.html_blocks import Block, blocks
from tickwatch.llm.labelled import sigmoid
from tickwatch.session import ship_package

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 24
INPUT = 2 * PATH_SIZE + WORD_SIZE + 5
BATCH = 32
# Blocks, padding included, that are classified at once; a longer page is classified alone.
BLOCKS_AT_ONCE = 4096

#: Names that layouts use for the parts of a page; the first list is the article's.
ARTICLE = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post entry">',
           '<section class="story">', '<div class="article-body">', '<div class="text body">', '<article class="page">']
AROUND = {
    "menu": ["<nav>", '<div class="menu">', '<div class="navbar">', '<ul id="navigation">', '<div class="breadcrumb">'],
    "top": ["<header>", '<div class="header">', '<div id="masthead">', '<div class="banner top">'],
    "notice": ['<div class="cookie notice">', '<div class="alert">', '<div id="consent">', '<div class="notice">',
               '<div class="popup subscribe">', '<div role="alert">'],
    "advert": ['<div class="ad">', '<div class="advert">', '<div class="sponsored">', '<div class="ads promo">',
               '<aside class="promo">', '<div id="banner-ad">', '<div class="advertisement">'],
    "form": ["<form>", '<form class="newsletter">', '<form id="search">', '<form class="login">'],
    "side": ["<aside>", '<div class="sidebar">', '<div class="related">', '<div class="widget">', '<div id="side">'],
    "comments": ['<section class="comments">', '<div id="comments">', '<div class="comment">', '<ol class="commentlist">',
                 '<div class="discussion replies">'],
    "foot": ["<footer>", '<div class="footer">', '<div id="copyright">', '<div class="bottom legal">'],
}


class Network(NamedTuple):
    """Weights of both directions (input, state and bias in one matrix each) and the output."""
    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray


def _place(text: str, size: int) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) % size


def vectors(page: list[Block]) -> np.ndarray:
    """One row per block: outer and inner tag path, words, and measures of its form."""
    out = np.zeros((len(page), INPUT), np.float32)
    for k, block in enumerate(page):
        for name in block.path:
            out[k, _place(name, PATH_SIZE)] = 1
        for name in block.path[-2:]:
            out[k, PATH_SIZE + _place(name, PATH_SIZE)] = 1
        words = block.text.split()
        step = 1 / len(words)
        for word in words:
            out[k, 2 * PATH_SIZE + _place(word, WORD_SIZE)] += step
        out[k, -5:] = (np.log1p(len(words)) / 5, block.linked, sum(w[-1] in ".!?" for w in words) * step,
                       k / len(page), 1)
    return out


def _run(x: np.ndarray, weights: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of an LSTM over ``(time, page, input)``."""
    state, cell = (np.zeros((x.shape[1], HIDDEN), np.float32) for _ in range(2))
    fed, out = x @ weights[:x.shape[2]], np.empty((*x.shape[:2], HIDDEN), np.float32)
    for t in range(len(x)):
        gates = fed[t] + state @ weights[x.shape[2]:]
        i, f, o = np.split(sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g, before, last = np.tanh(gates[:, 3 * HIDDEN:]), cell, state
        cell = f * cell + i * g
        state = out[t] = o * np.tanh(cell)
        if keep is not None:
            keep.append((i, f, o, g, before, cell, last))
    return out


def _learn(x: np.ndarray, weights: np.ndarray, kept: list, slope: np.ndarray) -> np.ndarray:
    """Gradient of the weights from the gradient of each state (backpropagation in time)."""
    total, size = np.zeros_like(weights), x.shape[2]
    d_state, d_cell = (np.zeros((x.shape[1], HIDDEN), np.float32) for _ in range(2))
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, before, cell, last = kept[t]
        d_state = d_state + slope[t]
        bent = np.tanh(cell)
        d_cell = d_cell + d_state * o * (1 - bent ** 2)
        gates = np.hstack([d_cell * g * i * (1 - i), d_cell * before * f * (1 - f),
                           d_state * bent * o * (1 - o), d_cell * i * (1 - g ** 2)])
        total[:size] += x[t].T @ gates
        total[size:] += last.T @ gates
        d_state, d_cell = gates @ weights[size:].T, d_cell * f
    return total


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages padded to one length, forward and with each page's own blocks reversed."""
    x = np.zeros((2, max(map(len, pages)), len(pages), INPUT), np.float32)
    for k, page in enumerate(pages):
        x[0, :len(page), k], x[1, :len(page), k] = page, page[::-1]
    return x[0], x[1]


def _turned(states: np.ndarray, lengths: list[int]) -> np.ndarray:
    out = np.zeros_like(states)
    for k, n in enumerate(lengths):
        out[:n, k] = states[:n, k][::-1]
    return out


def classify(pages: list[np.ndarray], net: Network) -> list[np.ndarray]:
    """Chance that each block of each page belongs to the article."""
    out: list[np.ndarray] = [np.empty(0)] * len(pages)
    order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: -len(pages[k]))
    while order:
        size = min(BATCH, max(1, BLOCKS_AT_ONCE // len(pages[order[0]])))
        own, order = order[:size], order[size:]
        ahead, back = _stack([pages[k] for k in own])
        states = np.concatenate([_run(ahead, net.forward), _turned(_run(back, net.backward), [len(pages[k]) for k in own])], 2)
        chance = sigmoid(states @ net.out[:-1] + net.out[-1])
        for j, k in enumerate(own):
            out[k] = chance[:len(pages[k]), j]
    return out


def train(pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12) -> Network:
    """Fit by Adam on the log loss of every block; the same pages give the same network."""
    draw = np.random.default_rng(3)
    net = Network(*(draw.standard_normal((INPUT + HIDDEN, 4 * HIDDEN)).astype(np.float32) * 0.08 for _ in range(2)),
                  draw.standard_normal(2 * HIDDEN + 1).astype(np.float32) * 0.1)
    first, second = ([np.zeros_like(w) for w in net] for _ in range(2))
    step = 0
    for _ in range(rounds):
        order = draw.permutation(len(pages))
        for at in range(0, len(order), BATCH):
            own, step = order[at:at + BATCH], step + 1
            lengths = [len(pages[k]) for k in own]
            ahead, back = _stack([pages[k] for k in own])
            kept: tuple[list, list] = ([], [])
            states = np.concatenate([_run(ahead, net.forward, kept[0]),
                                     _turned(_run(back, net.backward, kept[1]), lengths)], 2)
            error = sigmoid(states @ net.out[:-1] + net.out[-1])
            for j, k in enumerate(own):
                error[:lengths[j], j] -= labels[k]
                error[lengths[j]:, j] = 0
            error = (error / sum(lengths)).astype(np.float32)
            slope = error[..., None] * net.out[:-1]
            change = [_learn(ahead, net.forward, kept[0], slope[..., :HIDDEN]),
                      _learn(back, net.backward, kept[1], _turned(slope[..., HIDDEN:], lengths)),
                      np.append(np.einsum("tb,tbh->h", error, states), error.sum())]
            for k, (w, c) in enumerate(zip(net, change)):
                first[k] = 0.9 * first[k] + 0.1 * c
                second[k] = 0.999 * second[k] + 0.001 * c ** 2
                w -= (0.01 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return net


def laid_out(texts: list[str], draw: random.Random) -> tuple[str, list[int]]:
    """A page in a random layout, its text taken from ``texts``, and the label of each block."""
    page, labels = ["<html><head><title>", draw.choice(texts)[:60], "</title></head><body>"], []

    def add(text: str, label: int, before: str = "<p>", after: str = "</p>"):
        text = " ".join(text.replace("<", " ").replace(">", " ").replace("&", " ").split())
        if text:
            page.extend((before, text, after))
            labels.append(label)

    def words(most: int) -> str:
        return " ".join(draw.choice(texts).split()[:draw.randint(1, most)])

    def part(kind: str):
        opening = draw.choice(AROUND[kind])
        name = opening[1:-1].split()[0]
        page.append(opening)
        if kind in ("menu", "side", "foot") and draw.random() < 0.8:
            page.append("<ul>" * (name != "ul"))
            for _ in range(draw.randint(2, 7)):
                add(words(4), 0, '<li><a href="/x">', "</a></li>")
            page.append("</ul>" * (name != "ul"))
        if kind in ("side", "comments", "top") and draw.random() < 0.5:
            add(words(5), 0, "<h3>", "</h3>")
        for _ in range(draw.randint(1, 6 if kind == "comments" else 2)):
            long = draw.random() < (0.6 if kind == "comments" else 0.2)
            add(draw.choice(texts) if long else words(14), 0, *draw.choice([("<p>", "</p>"), ("<div>", "</div>"), ("", "<br>")]))
        page.append(f"</{name}>")

    wrapped = draw.random() < 0.4
    page.append('<div class="wrapper page">' * wrapped)
    for kind in ("top", "menu", "notice", "advert", "side", "form"):
        if draw.random() < 0.45:
            part(kind)
    opening = draw.choice(ARTICLE)
    page.append(opening)
    add(words(12), 1, *draw.choice([("<h1>", "</h1>"), ("<h2>", "</h2>"), ("<header><h1>", "</h1></header>")]))
    for _ in range(draw.choice([0, 1, 2, 4, 7, 12])):
        if draw.random() < 0.08:
            part(draw.choice(["advert", "form", "notice", "side"]))
        add(draw.choice(texts) if draw.random() < 0.7 else words(8), 1, *draw.choice(
            [("<p>", "</p>")] * 6 + [("<p><b>", "<br>"), ("<blockquote>", "</blockquote>"), ("<ul><li>", "</li></ul>"),
                                     ("<h2>", "</h2>"), ("<div>", "</div>"), ("<pre>", "</pre>")]))
    page.append(f"</{opening[1:-1].split()[0]}>")
    for kind in ("comments", "side", "advert", "form", "notice", "foot"):
        if draw.random() < 0.45:
            part(kind)
    page.append("</div>" * wrapped + "</body></html>")
    return "".join(page), labels


def fit(pages: DataFrame, sample: int = 200, layouts: int = 900) -> Network:
    """Train on ``layouts`` pages made of the text of about ``sample`` pages at most."""
    share = sample / max(sample, pages.count())
    chosen = (pages.where("html is not null").where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))
              .select("html").orderBy(F.xxhash64("html"), "html").limit(2 * sample))
    texts = [b.text for r in chosen.collect() for b in blocks(r[0])] or ["text"]
    draw = random.Random(11)
    made = [(blocks(page), np.array(labels, np.float32)) for page, labels in (laid_out(texts, draw) for _ in range(layouts))]
    made = [(vectors(b), y) for b, y in made if len(b) == len(y)]
    return train([x for x, _ in made], [y for _, y in made])


def extract(pages: DataFrame, net: Network) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the article's blocks joined by spaces, in page order.

    The whole page is read.  A null or empty page, or one without an article, has an empty
    text.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(htmls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in htmls:
            texts = []
            for at in range(0, len(batch), 256):
                parsed = [blocks(page) for page in batch.iloc[at:at + 256]]
                for page, chance in zip(parsed, classify([vectors(p) for p in parsed], net)):
                    texts.append(" ".join(b.text for b, c in zip(page, chance) if c >= 0.5))
            yield pd.Series(texts, dtype=object)

    return (pages.select("page_id", "url", main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, data_dir, "pages", "page_id", "url", "html")
    return extract(pages, fit(pages))
