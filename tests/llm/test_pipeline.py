"""The corpus pipeline from documents to tokens on small made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline


def _write(spark, folder: str, documents: list[tuple], labels: list[tuple], benchmark: list[tuple]) -> str:
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(12)
    parts = [f"{a}{b}" for a in ("mor", "lin", "tas", "ved", "kor", "pel") for b in ("a", "en", "is", "o", "um", "ing")]
    words = [a + b for a in parts for b in ["", *parts]]  # enough of them for a long text that doesn't repeat itself

    def prose(size: int) -> str:
        return " ".join(rng.choices(words, k=size)).capitalize() + "."

    item = prose(25)
    texts: dict[int, str | None] = {i: prose(rng.randint(40, 90)) for i in range(60)}
    texts |= {i: "!!! $$$ ### 0000 ||| @@@ " * 20 for i in range(100, 130)}
    texts |= {200: texts[0], 201: f"{texts[1]} And more.", 202: f"{prose(30)} {item} {prose(30)}", 203: " ".join(prose(60) for _ in range(200)), 204: None, 205: ""}
    documents = [(i, t, "en", f"site{i % 2}", len(t or "")) for i, t in texts.items()]
    labels = [(i, int(i < 100), 0) for i in texts if i < 200 and i % 3]
    folder = _write(spark, f"{scratch}/tables", documents, labels, [(1, item), (2, None)])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i for i in got if i < 200} == set(range(60))
    assert 203 in got and not {200, 201, 202} & set(got)
    assert all(r.n_tokens * 4 == len(r.ids) and r.n_tokens > 40 for i, r in got.items() if i < 60 or i == 203)


def test_no_documents_make_no_tokens(spark, scratch):
    assert corpus_pipeline.run(spark, _write(spark, f"{scratch}/tables", [], [], [])).count() == 0
