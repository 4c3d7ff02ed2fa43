"""The corpus operators against brute force on small rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxframe.llm import benchmark_leaks, exact_duplicates, hash_tree, near_duplicates, quality_ranking, quotations, site_lines, suffix_tree, url_rules, word_bpe
from wxframe.llm.frequent import most_frequent
from wxframe.llm.word_transducer import WordTransducer

SCHEMA = "doc_id long, text string, source string, size string, bucket string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(25)]
    near = []
    for text in base[:12]:
        for edits in (1, 2, 4):
            changed = text.split(" ")
            for i in rng.sample(range(len(changed)), edits):
                changed[i] = "changed"
            near.append(" ".join(changed))
    return [*base, *near, *base[:3], None, "", " \n\t", "one two", "ONE  two", "x" * 50_000, "é Σ <|endoftext|> don't 12"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns named like those that operators use within
    return spark.createDataFrame([(i, t, f"site{i % 2}", "s", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_links_near_the_limit_match_all_pairs(spark):
    # one original, many edited copies of it around the limit, and copies of some of these
    rng = random.Random(8)
    original = [f"w{i}" for i in range(120)]

    def edited(words: list[str], edits: int) -> list[str]:
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
        return words

    copies = [edited(original, rng.randint(0, 9)) for _ in range(150)]
    copies += [edited(copy, rng.randint(1, 4)) for copy in copies[:60]] + [copy[: rng.randint(80, 120)] for copy in copies[60:90]]
    texts = [" ".join(words) for words in copies]
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if 100 * len(x & y) >= 75 * len(x | y)]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert 5 < len(set(group)) < 150
    docs = spark.createDataFrame([(i, t, "a", "s", None) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(group))


def test_exact_duplicates(docs, texts, none):
    got = exact_duplicates.exact_duplicates(docs).collect()
    same = {i: [j for j, u in enumerate(texts) if (u or "") == (t or "")] for i, t in enumerate(texts)}
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {(i, max(s), len(s), max(s) == i) for i, s in same.items()}
    assert exact_duplicates.exact_duplicates(none).count() == 0


def test_one_more_shard_only_takes(docs, none):
    tree = hash_tree.balanced_tree(8)
    many = docs.crossJoin(docs.sparkSession.range(20)).withColumn("doc_id", F.col("doc_id") * 20 + F.col("id")).drop("id")
    rows = hash_tree.shard_documents(many, tree, hash_tree.with_new_region(tree, 8)).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert hash_tree.shard_documents(none, tree, tree).count() == 0


def test_tokens_match_the_public_library(docs, texts, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    encoder = word_bpe.WordEncoder(docs, path, lexicon_words=100)
    for row in encoder.decode(encoder.encode(docs, "doc_id")).collect():
        want = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == tokenizer.decode(want, skip_special_tokens=False)
    assert word_bpe.WordEncoder(none, path).encode(docs, "doc_id").count() == len(texts)


def test_texts_are_encoded_and_decoded_by_the_same_processes(docs):
    encoder = word_bpe.WordEncoder(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), lexicon_words=100)
    both = encoder.round_trip(docs, "doc_id")
    assert sorted(both.collect()) == sorted(encoder.decode(encoder.encode(docs, "doc_id")).collect())
    assert both._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_transducer_finds_exactly_its_words():
    lexicon = {w.encode(): [i, i + 1] for i, w in enumerate(["a", "ab", "abc", "bc", "xbc", "é"])}
    words = ["a", "b", "abc", "abcd", "xbc", "é", ""]
    ends = np.cumsum([len(w.encode()) for w in words])
    data = np.frombuffer("".join(words).encode(), np.uint8)
    places = WordTransducer.compile(lexicon).find(data, np.concatenate([[0], ends[:-1]]), ends)
    assert [p >= 0 for p in places] == [w.encode() in lexicon for w in words]
    assert len(set(places[places >= 0])) == 4


def test_language_scores_count_every_token(docs, texts, none):
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    counts: dict[str, int] = {}
    for token in (t for text in tokens for t in text):
        counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for row in suffix_tree.score_texts(docs, docs).collect():
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens[row.doc_id]),) * 2 + (total,)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert suffix_tree.score_texts(docs, none).count() == len(texts)


def test_rare_contexts_count_in_a_large_corpus(spark):
    common = spark.range(1200).select(F.expr("repeat('the same few words again and again ', 300)").alias("text"))
    rare = spark.createDataFrame([("qjxvkz",)] * 15, "text string")
    docs = spark.createDataFrame([(1, "qjxvkz"), (2, "zkvxjq")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, common.union(rare)).collect()}
    assert scores[1] > -10 > scores[2]


def test_leaks_are_found_with_edits(spark, docs, texts, none):
    item = texts[5].split(" ")[4:26]
    edited = [*item[:9], "other", *item[10:]]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited)), (3, "never seen words in any of them"), (4, "w1"), (5, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert found[5, 1] == 0 and found[5, 2] == 1 and {i for _, i in found} == {1, 2}
    assert 5 not in {r.doc_id for r in benchmark_leaks.drop_leaking(docs, benchmark).collect()}
    assert benchmark_leaks.find_leaks(none, benchmark).count() == 0


@pytest.mark.parametrize("n_words", [8, 20, 50, 200, 800])
def test_much_edited_items_of_any_length_are_found(spark, n_words):
    rng = random.Random(n_words)
    vocabulary = [f"v{i}" for i in range(3000)]
    often = [1 / (i + 5) for i in range(3000)]
    items = [rng.choices(vocabulary, often, k=n_words) for _ in range(60)]

    def edited(words: list[str]) -> list[str]:
        words = list(words)
        for _ in range(int(benchmark_leaks.MAX_EDIT_SHARE * n_words)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], [rng.choice(vocabulary)]])
        return words

    texts = [" ".join([*rng.choices(vocabulary, often, k=40), *edited(item), *rng.choices(vocabulary, often, k=40)]) for item in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert sum((i, i) in found for i in range(60)) >= benchmark_leaks.TARGET_RECALL * 60


def test_no_benchmark_finds_nothing(spark, docs, texts):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.find_leaks(docs, benchmark).count() == 0
    assert benchmark_leaks.drop_leaking(docs, benchmark).count() == len(texts)


def test_edit_distance_to_a_stretch():
    assert benchmark_leaks.edit_distance(np.array([1, 2, 3, 4]), np.array([9, 1, 3, 4, 9])) == 1
    assert benchmark_leaks.edit_distance(np.array([1, 2]), np.array([], int)) == 2


def test_boilerplate_lines_go_and_copies_stay(spark):
    rows = [(i, f"own {i}\nAll rights reserved." if i else "All rights reserved.", "a", "s", None) for i in range(40)] + [(40, None, None, "s", None)]
    got = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == "own 3" and got[0] == "All rights reserved." and got[40] is None


def test_near_copies_keep_their_text(spark):
    original = [f"sentence {i} of a text that many pages repeat" for i in range(20)]
    copies = ["\n".join([*original[: i % 20], f"edited {i}", *original[i % 20 + 1 :]]) for i in range(30)]
    articles = [" ".join(f"word{i}x{k}" for k in range(40)) for i in range(30)]
    menu = "\nHome\nNews of the day\nAbout this site"
    texts = [*copies, *[a + menu for a in articles]]
    got = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(spark.createDataFrame([(i, t, "a", "s", None) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert [got[i] for i in range(60)] == [*copies, *articles]


def _without_boilerplate(pages: list[tuple[str | None, str | None]]) -> list[str | None]:
    """The texts of (site, text) without boilerplate lines, counted page by page."""

    def lines(text: str | None) -> set[str]:
        return {line.strip(" ") for line in (text or "").split("\n")} - {""}

    def frequent(listed: list[set[str]], site: str) -> set[str]:
        total = sum((s or "") == site for s, _ in pages)
        counts = Counter(line for (s, _), found in zip(pages, listed) if (s or "") == site for line in found)
        return {line for line, n in counts.items() if n >= site_lines.MIN_PAGES and n > total * site_lines.MAX_RATIO}

    out = [text for _, text in pages]
    for site in {s or "" for s, _ in pages}:
        common = frequent([lines(text) for _, text in pages], site)
        beside_text = []
        for _, text in pages:
            shared = " ".join(line for line in (text or "").split("\n") if line.strip(" ") in common)
            own = len(shared) <= site_lines.COPIED_SHARE * len(text or "") or len(shared.split()) < site_lines.COPIED_WORDS
            beside_text.append(lines(text) & common if own else set())
        boilerplate = frequent(beside_text, site)
        for i, (s, text) in enumerate(pages):
            kept = [line for line in (text or "").split("\n") if line.strip(" ") not in boilerplate]
            if (s or "") == site and "".join(kept).strip(" "):
                out[i] = "\n".join(kept)
    return out


def test_boilerplate_matches_a_count_page_by_page(spark, none):
    rng = random.Random(11)
    footer = [f"part {i} of the footer of this site" for i in range(6)]

    def prose(words: int) -> str:
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))

    pages = [("large", "\n".join([prose(300 if i % 2 else 10), *footer])) for i in range(100)]
    pages += [("small", f"{prose(60)}\n  All of the rights are reserved. ") for _ in range(9)]
    pages += [("two", f"{prose(60)}\nOn both of the two pages") for _ in range(2)]
    pages += [(None, prose(5)), (None, None), (None, ""), ("large", " \n\n"), ("large", "\n".join(footer)), ("small", prose(20_000))]
    got = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(spark.createDataFrame([(i, t, s, "s", None) for i, (s, t) in enumerate(pages)], SCHEMA)).collect()}
    assert [got[i] for i in range(len(pages))] == _without_boilerplate(pages)
    assert not any("\n" in got[i] for i in range(109)) and "\n" in got[109]
    assert site_lines.drop_site_boilerplate(none).count() == 0


def test_quality_scores_order_held_out_documents(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["plain", "words", "make", "a", "text"], k=40)) for _ in range(60)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", "!! "), "a", "s", None) for i, t in enumerate(good)] + [(99, None, "a", "s", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in quality_ranking.fit_ranking(docs, labels).score(docs).select("doc.doc_id", "score").collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(40, 60)) and 0 <= scores[99] <= 1


def test_quality_is_learned_from_every_labelled_document(spark):
    # texts tell good from bad only after the first 5,000 documents of each class in hash order
    place = F.row_number().over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id")))
    rows = spark.range(10_800).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality")).withColumn("late", place > 5_000)
    text = F.when(~F.col("late"), "some plain words").when(F.col("quality") == 1, "some more plain words here").otherwise("some 12345 67890")
    docs = rows.select("doc_id", text.alias("text"))
    scores = quality_ranking.fit_ranking(docs, rows.select("doc_id", "quality")).score(docs).select("doc.text", "score").distinct().collect()
    bad, plain, good = (r.text for r in sorted(scores, key=lambda r: r.score))
    assert (bad, plain, good) == ("some 12345 67890", "some plain words", "some more plain words here")
    assert len({round(r.score, 3) for r in scores}) == 3


def test_url_rules(spark):
    urls = ["http://A.example.com/en/1?x", "https://www.example.com/en/1", "http://x.net/es/", "http://x.net/de/", "no scheme", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labels).collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block") and got[1][2:] == ("www.example.com/en/", "allow")
    assert got[2][2:] == ("net/es/", "block") and got[3][2] is None and got[4] == got[5] == ("", "", None, "allow")


def test_mined_rules_judge_what_no_curated_rule_decides(spark):
    # made-up sites: one that is mostly unwanted, one that seldom is, and one that a curated rule allows
    urls = [f"http://{'casino' if i % 3 == 0 else 'library'}.example.org/{i}" for i in range(90)] + [f"http://bets.example.com/{i}" for i in range(90, 120)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0 and i < 90), 0) for i in range(120) if i % 2], "doc_id long, quality int, toxic int")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labels).collect()}
    assert {i: r.verdict for i, r in got.items()} == {i: "block" if i < 90 and i % 3 == 0 else "allow" for i in range(120)}
    assert got[0].confidence == 1 and got[0].rule is None and got[90].rule == "com/" and got[90].confidence is None
    # where all pages are unwanted, no combination stands out
    unwanted = labels.withColumn("quality", F.lit(0))
    assert url_rules.judge_urls(pages, unwanted).where("verdict = 'block'").count() == 0
    assert url_rules.judge_urls(pages.limit(0), labels.limit(0)).count() == 0


def test_replies_are_linked_by_their_quotations(spark):
    rows = [
        (1, 1, 1, "a", "First question\nover two lines"),
        (1, 2, 2, "b", "An answer\n\nAnn wrote:\n> first  question over\n> two lines"),
        (1, 3, 3, "a", "> An answer\n>> First question over two lines\nThanks"),
        (1, 4, 4, "c", None),
        (2, 5, 5, "c", "> An answer\nin another archive"),
    ]
    got = {r.message_id: r for r in quotations.conversations_from_quotations(spark.createDataFrame(rows, "archive long, message_id long, sent long, role string, text string")).collect()}
    assert {i: (r.conversation_id, r.turn, r.parent_id, r.depth) for i, r in got.items()} == {1: (1, 0, None, 0), 2: (1, 1, 1, 1), 3: (1, 2, 2, 2), 4: (4, 0, None, 0), 5: (5, 0, None, 0)}
    assert got[2].text == "An answer" and got[3].text == "Thanks" and got[4].text == ""


def test_authors_keep_their_own_lines(spark):
    # made-up messages
    texts = ["She wrote:\nA poem about rain.\nprint:\n>>> x = 1\nend", "He wrote:\nprose\n\nAnn wrote:\n\n> She wrote:\n> > deeper\nYes", "Bob wrote:", ""]
    rows = [(1, i, i, "a", text) for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "archive long, message_id long, sent long, role string, text string")
    got = {r.message_id: r.text for r in quotations.conversations_from_quotations(messages).collect()}
    assert got == {0: texts[0], 1: "He wrote:\nprose\n\nYes", 2: "Bob wrote:", 3: ""}
    assert quotations.conversations_from_quotations(messages.limit(0)).count() == 0


def test_replies_stay_in_their_copy_of_a_thread(spark):
    def thread(first: int, opening: str) -> list[tuple]:
        return [
            (1, first, first, "a", opening),
            (1, first + 1, first + 1, "b", f"Yes.\n\n> {opening}"),
            (1, first + 2, first + 2, "a", f"Thanks\n\n> Yes.\n>> {opening}"),
        ]

    rows = [*thread(10, "Is it open?"), *thread(20, "Is it open?"), *thread(30, "Is it late?")]
    # sent last, and only what it quotes in turn tells which "Yes." it answers
    rows.append((1, 40, 40, "c", "Really?\n\n> Yes.\n>> Is it open?"))
    messages = spark.createDataFrame(rows, "archive long, message_id long, sent long, role string, text string")
    want = {10: None, 11: 10, 12: 11, 20: None, 21: 20, 22: 21, 30: None, 31: 30, 32: 31, 40: 21}
    assert {r.message_id: r.parent_id for r in quotations.conversations_from_quotations(messages).collect()} == want


def test_a_passage_that_many_messages_write_spans_ranges(spark):
    # AQE would join such small ranges again
    rows = [(1, i, i, "a", "Same words" if i % 3 == 0 else f"own {i}\n> Same words") for i in range(300)]
    messages = spark.createDataFrame(rows, "archive long, message_id long, sent long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = quotations.conversations_from_quotations(messages).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.message_id: r.parent_id for r in found} == {i: i - i % 3 if i % 3 else None for i in range(300)}


def test_most_frequent_is_bounded(spark):
    counts = spark.createDataFrame([(i, 2**i) for i in range(10)] + [(99, 1)], "key long, n long")
    assert {r.key for r in most_frequent(counts, "n", 3).collect()} == {7, 8, 9}
    assert most_frequent(counts, "n", 100).count() == 11
