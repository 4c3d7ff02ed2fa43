"""Collocations against a plain count of every phrase; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from wxframe.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n string, size string"


def plain(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> dict[tuple[str, int], tuple]:
    counts: Counter = Counter()
    totals: Counter = Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    contained = set()
    for (lang, *words), a in candidates.items():
        for k in range(2, len(words)):
            contained |= {p for i in range(len(words) - k + 1) if 100 * a >= 80 * counts[p := (lang, *words[i : i + k])]}
    found = []
    for p, a in candidates.items():
        cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[0], *p[k:]]), k, counts[p[:k]], counts[p[0], *p[k:]]) for k in range(2, len(p))]
        score, _, left, right = min(cuts)
        if p not in contained:
            found.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right))
    out: dict[tuple[str, int], tuple] = {}
    for lang in totals:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(f for f in found if f[0] == lang)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return out


@pytest.mark.parametrize("min_count", [4, 30])
def test_collocations_match_a_plain_count(spark, min_count):
    rng = random.Random(9)
    words = ["New", "york", "CITY", "of", "the", "é", "Σ", "red-hot", "a", "b", "ça", "x y"]
    set_phrases = ["New York city hall", "of the", "a a a a", "once upon a time"]
    rows: list[tuple[str | None, str | None]] = [(None, "en"), ("", None), (" \t\n.", "en"), ("one two", None)]
    for i in range(400):
        parts = [rng.choice(set_phrases) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(1, 30))]
        text = "".join(p + rng.choice([" "] * 6 + ["  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]) for p in parts)
        rows += [(text, rng.choice(["en", "en", "fr", None]))] * (1 + (i % 50 == 0))
    rows.append(("long text " * 40_000, "de"))
    docs = spark.createDataFrame([(i, t, lang, "x", None, "y") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(20)
    got = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations.collocations(docs, min_count, top=25).collect()}
    assert got == plain(rows, min_count, 25)


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counted_phrases_take_few_bytes():
    hashes = np.random.default_rng(3).integers(0, 2**32, 1_000_000, dtype=np.uint32)
    packed = collocations._packed_counts(2, 0, hashes)
    size = sum(len(pa.compress(x, "lz4", asbytes=True)) for column in ("steps", "counts") for x in packed[column].to_pylist())
    assert size < 3 * len(hashes)
    # of one part of the corpus, fifteen times: a phrase with 15 occurrences there and up to 14 elsewhere can't reach 30
    rows = pa.Table.from_batches([packed] * 15)
    found, counts = np.unique(hashes[hashes >> 21 == 7], return_counts=True)
    seventh = collocations._candidates(rows.filter(pc.equal(rows["range"], 7)), 30)
    assert seventh["phrase"].to_numpy().view(np.uint32).tolist() == found[counts > 1].tolist()
