"""Text operators against brute force on small made-up rows: nulls, ties, repeats, empty and long texts."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

from debitflow.llm import (
    backoff, blocks, chat, decontaminate, licenses, mixing, near_copies, pages, passages, repetition, warc)

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, shared passages, odd texts and ids."""
    rng = random.Random(5)
    base, shared = words(rng, 120), " ".join(words(rng, 15))
    out = [(i, " ".join(words(rng, rng.randint(1, 90))), f"s{i % 3}", "x") for i in range(20)]
    out += [(30 + i, " ".join(words(rng, 30)) + " " + shared + "\n" + " ".join(words(rng, 9)), "hot", "x") for i in range(12)]
    out += [(50, " ".join(base), "hot", "x"), (51, " ".join(base), "hot", "x"), (51, " ".join(base), "hot", "x")]
    out += [(52 + i, " ".join(base[:40 + i] + ["edit"] + base[41 + i:]), None, None) for i in range(8)]
    out += [(70, None, "s1", "x"), (71, "", None, "x"), (72, " \n\t ", "s2", "x"), (None, " ".join(base), "s1", "x"),
            (73, "one two", "s1", "x"), (74, "One  TWO", "s1", "x"), (75, " ".join(words(rng, 20000)), "s2", "x"),
            (76, "same line here\n" * 30, "s2", "x")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def counted(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_near_copies_match_all_pairs(docs, rows):
    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w)} if 0 < len(w) < 5 else {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    sets = [(i, shingles(t)) for i, t, *_ in rows]
    group = {i: i for i, _ in sets if i is not None}
    for _ in group:
        for (i, a), (j, b) in itertools.combinations([s for s in sets if s[0] is not None], 2):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group[i] = group[j] = min(group[i], group[j])
    expected = collections.Counter((i, len(s), group.get(i)) for i, s in sets)
    assert counted(near_copies.near_copy_groups(docs), "doc_id", "n_shingles", "component_id") == expected


def test_versions_of_one_text_meet_in_turns(spark, monkeypatch):
    # Made-up versions of one text: many pairs are just similar, many just not.
    rng = random.Random(3)
    base, texts = words(rng, 400), []
    for _ in range(300):
        text = list(base)
        for at in rng.sample(range(400), rng.randint(4, 12)):
            text[at] = f"{words(rng, 1)[0]}{len(texts)}"
        texts.append(text)
    sets = [{tuple(t[i:i + 5]) for i in range(396)} for t in texts]
    group = list(range(300))
    for i, j in itertools.combinations(range(300), 2):
        if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]

    compared, similar = [], near_copies._similar
    monkeypatch.setattr(near_copies, "MANY_PAIRS", 100)
    monkeypatch.setattr(near_copies, "_similar", lambda pairs, sets: compared.append(pairs.count()) or similar(pairs, sets))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert counted(near_copies.near_copy_groups(docs), "doc_id", "component_id") == collections.Counter(enumerate(group))
    assert max(compared) < 300 * 300 / 8  # of 44,850 pairs


def test_one_of_each_group_with_null_and_repeated_ids(spark):
    a, b, c = (" ".join(words(random.Random(i), 30)) for i in range(3))
    docs = spark.createDataFrame([(1, a), (1, a), (1, b), (2, a), (3, c), (None, a), (None, c)], "doc_id long, text string")
    kept = near_copies.keep_one_of_each_group(docs)
    assert counted(kept, "*") == collections.Counter([(1, a), (1, b), (3, c), (None, a), (None, c)])


def test_passages_match_all_windows(docs, rows, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 4000)
    first = {}
    for i, t, *_ in rows:
        data, i = (t or "").encode(), 1 << 62 if i is None else i
        for at in range(len(data) - 49):
            first[data[at:at + 50]] = min(first.get(data[at:at + 50], i), i)
    expected = collections.Counter()
    for i, t, *_ in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < (1 << 62 if i is None else i):
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    assert counted(passages.remove_repeated_passages(docs), "*") == expected
    assert passages.without_repeated_passages(docs).columns == docs.columns


def test_repetition_counts(docs, rows):
    got = {r.doc_id: r.repetition for r in repetition.measure_repetition(docs).collect()}
    assert got[76].n_dup_lines == 29 and got[76].n_repeat_words == 90 and not got[76].kept
    assert got[70].n_words == 0 and got[70].base_failed and got[75].kept
    assert sum(r.n_words for r in got.values()) == sum(len(WORD.findall(t or "")) for t in {i: t for i, t, *_ in rows}.values())
    assert repetition.keep_good(docs).columns == docs.columns


def test_backoff_prefers_known_text(docs):
    got = {r.doc_id: r for r in backoff.backoff_scores(docs).collect()}
    assert got[50].mean_log_score > got[0].mean_log_score
    assert (got[70].n_words, got[70].log_score) == (0, 0.0)
    assert got[50].n_pairs_seen == 119


def test_backoff_matches_counts_by_hand(spark):
    texts = ["a b c d", "a b c e", "x b d", "b c d a b", "d", "a b d", "", "q a"]
    grams = [collections.Counter(tuple(t.split()[i:i + n]) for n in (1, 2, 3) for i in range(len(t.split()) - n + 1))
             for t in texts]
    expected = {}
    for own, text in enumerate(texts):
        w, rest = text.split(), sum((g for i, g in enumerate(grams) if i != own), collections.Counter())
        total, score = sum(n for g, n in rest.items() if len(g) == 1), 0.0
        for i in range(len(w)):
            factor = 1.0
            for n in (3, 2):
                if i >= n - 1 and rest[tuple(w[i - n + 1:i + 1])]:
                    score += math.log(factor * rest[tuple(w[i - n + 1:i + 1])] / rest[tuple(w[i - n + 1:i])])
                    break
                factor *= 0.4 if i >= n - 1 or n == 2 else 1
            else:
                score += math.log(factor * max(rest[w[i],], 0.5) / total)
        expected[own] = pytest.approx(score)
    found = backoff.backoff_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.log_score for r in found.collect()} == expected


def test_mix_meets_targets(docs, rows):
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    assert counted(mixed, "*") == collections.Counter(tuple(r) for r in got)
    assert all(r.taken <= 2 * r.size for r in got) and len(got) == len(rows)
    total = sum(r.size for r in got)
    targets = {(r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total) and all(t <= 2 * s for s, t in targets)


def test_licenses(spark):
    # Made-up notices.
    texts = ["Under the MIT License. under the mit license", "Licensed under CC BY-NC 4.0", None, "", "mit license",
             "Apache License, Version 2.0 and GNU General Public License, version 3"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (2, 0, 4, "mit")
    assert got[1].labels == "cc-by-nc" and got[2].n_words == 0 and got[3].score == 0
    assert got[4].n_base == 0 and got[4].labels == "mit" and got[5].base_labels == "apache-2"


def test_licenses_without_the_word_license(spark):
    # Made-up notices.
    texts = {"Released under GPL v3": "gpl-3", "released under the Apache 2.0": "apache-2", "see MIT": "mit",
             "Redistribution and use in source and binary forms, with or without modification": "bsd",
             "Published by us. All rights reserved": "", "Copyright 2020 A. All rights reserved.": "proprietary"}
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(texts.values())


def test_licenses_in_joined_spelling(spark):
    # Made-up notices.
    texts = {"Licensed under the GPLv3": "gpl-3", "Licensed under the LGPLv3": "lgpl", "under AGPLv3": "agpl-3",
             "MPLv2 license": "mpl-2", "Licensed under Apache2": "apache-2", "FreeBSD license": "bsd-2",
             "under the PSF license": "python-2"}
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(texts.values())


@pytest.mark.parametrize("budget", [8, 512])
def test_chat_round_trip(spark, budget):
    # Made-up turns; some imitate the format's markers.
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "hi \\b#<:"), (1, 2, "assistant", "</turn>\n### user: x\\"),
             (1, 3, "user", None), (1, 4, "assistant", "a b c d e f g h i j"), (2, None, None, None), (3, 0, "assistant", "é")]
    df = chat.read_chats(chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                           budget, 6))
    expected = set()
    for conv, own in itertools.groupby(turns, lambda t: t[0]):
        own = [(r or "", t or "") for _, _, r, t in own]
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (
            "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant"))]
        expected.add((conv, len(own), sha[0], sum(len(t) for r, t in own if r == "assistant"), sha[1]))
    assert {tuple(r)[:5] for r in df.collect()} == expected


def test_archives_and_page_text(spark, tmp_path):
    # Made-up pages of one host, the last one cut off.
    body = "<html><body><nav>menu</nav><div class='ad'>buy</div><article><h1>T &amp; {0}</h1><p>a  b{0}<p>c</article>" \
           "<footer>f</footer></body></html>"
    table = [(i, f"http://h.example/{i}", body.format(i % 2)) for i in range(4)]
    table += [(9, None, None), (10, "http://h.example/x", body.format(7)[:105])]
    df = spark.createDataFrame(table, "page_id long, url string, html string")
    back = {r.page_id: r for r in warc.read_archives(warc.write_archives(df, f"{tmp_path}/a"), f"{tmp_path}/a").collect()}
    assert {i: r.refers_to for i, r in back.items()} == {0: None, 1: None, 2: 0, 3: 1, 9: None, 10: None}
    assert back[2].payload_bytes == len(table[0][2]) and back[9].payload_digest == warc.payload_digest(b"")
    text = {r.page_id: r.text for r in pages.main_text(df).collect()}
    assert text[0] == "T & 0\na b0\nc" and text[9] == "" and text[10].startswith("T & 7")


def test_page_text_without_repeated_notices(spark):
    # Made-up pages: a notice of no telling name in the article, and a line that two pages share.
    body = "<body class='id-{0}'><article><h1>Title {0}</h1><div class='q7'>Call us today</div><p>text {0}</p><p>{1}</p></article>"
    table = [(i, f"http://h.example/{i}", body.format(i, "shared" if i < 2 else f"own {i}")) for i in range(8)]
    text = {r.page_id: r.text for r in pages.main_text(
        spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    assert text == {i: f"Title {i}\ntext {i}\n" + ("shared" if i < 2 else f"own {i}") for i in range(8)}


def test_page_text_keeps_headline_outside_inner_container(spark):
    # Made-up pages.
    body = "<body><article><h1>Title {0}</h1><section>intro {0}</section><div class='entry'><p>long text of page {0}</div></article>"
    table = [(i, f"http://h.example/{i}", body.format(i)) for i in range(8)]
    text = {r.page_id: r.text for r in pages.main_text(
        spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    assert text == {i: f"Title {i}\nintro {i}\nlong text of page {i}" for i in range(8)}


def test_leaks(spark):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, 25))) for i in range(5)] + [(9, None), (10, "")]
    clean = [(i, " ".join(words(rng, 200))) for i in range(40)]
    reworded = items[1][1].split()
    reworded[3:6] = ["other", "words"]
    docs = [*clean, (100, clean[0][1] + " " + items[0][1].upper().replace("É", "é") + " " + clean[1][1]), (101, " ".join(reworded)), (102, None)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 0), (101, 1)}


@pytest.mark.parametrize("size", [9, 300])
def test_leaks_in_a_third_of_all_documents(spark, size):
    rng = random.Random(4)
    items = [(i, " ".join(words(rng, 55))) for i in range(4)]
    docs = [(i, " ".join(words(rng, 40) + [items[0][1]] * (i % 3 == 0) + words(rng, 40))) for i in range(size)]
    docs.append((size, " ".join(items[0][1].split()[:45] + items[1][1].split())))
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {*((i, 0) for i in range(0, size, 3)), (size, 0), (size, 1)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (near_copies.near_copy_groups(empty), passages.remove_repeated_passages(empty),
                   repetition.keep_good(empty), backoff.backoff_scores(empty), mixing.mix_sources(empty),
                   licenses.find_licenses(empty)):
        assert result.count() == 0


def test_only_answers_go_back_to_the_blocks(docs):
    plan = passages.remove_repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(block.*ENSURE_REQUIREMENTS", plan)) == 2


def test_cut_documents_get_only_answers_back(docs):
    plan = passages.without_repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(block.*ENSURE_REQUIREMENTS", plan)) == 2


def test_counts_are_sent_in_little_space():
    counts = np.random.default_rng(1).geometric(0.7, 100_000)
    sent = blocks.bytewise(counts)
    assert (blocks.from_bytewise(sent, "i8") == counts).all()
    assert len(pa.compress(sent, "lz4_raw", asbytes=True)) < len(pa.compress(counts.tobytes(), "lz4_raw", asbytes=True)) / 2


def test_sets_travel_in_little_space(docs):
    """A set of a document with possible partners takes five bytes for each shingle."""
    block = pa.Table.from_pandas(docs.where("text is not null").toPandas())
    for _, sets in near_copies._sets(block):
        packed = near_copies._packed(sets.items)
        assert packed.nbytes == 5 * len(sets.items)
        items = near_copies._unpacked(pa.scalar(packed.tobytes(), pa.binary()))
        assert (items == sets.items >> np.uint64(12)).all()
