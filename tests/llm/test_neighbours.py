"""Neighbour voting: term counts by hand, and held-out accuracy on made-up good and bad texts."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from debitflow.llm import neighbours, queries
from debitflow.llm.bytegrid import slices


@pytest.mark.parametrize("window", [5, 1 << 20])
def test_terms_of_each_text(monkeypatch, window):
    monkeypatch.setattr(neighbours, "WINDOW_BYTES", window)
    texts = ["", "ab", "abc", "the The  the the 42 !é", None, "x" * 40, "abcabc", ""]
    (found,) = [neighbours.count_terms(s) for s in slices(pa.array(texts))]
    term = {}
    for text, counts in zip(texts, found, strict=True):
        data = (text or "").encode()
        runs = collections.Counter(data[i:i + 3] for i in range(len(data) - 2))
        assert counts[:neighbours.RUNS].sum() == sum(runs.values())
        (alone,) = [neighbours.count_terms(s) for s in slices(pa.array([text]))]
        assert (alone[0] == counts).all()
        term[text] = counts
    assert term["abcabc"][np.flatnonzero(term["abc"][:neighbours.RUNS])].tolist() == [2]
    shapes = {i: int(n) for i, n in enumerate(term[texts[3]][neighbours.RUNS:]) if n}
    assert shapes == {2 * 4: 2, 2 * 4 + 1: 1, 32 + 2 * 4: 1, 4 + 2: 1, 2 * 4 + 3: 1}


def made_up(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(1, 8))) for _ in range(rng.randint(20, 90))]
    return " ".join(words if good else [w for w in words[:9] for _ in range(9)] if rng.random() < 0.5 else [w + "$$" for w in words])


def test_votes_on_texts_that_were_not_learned(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng, i % 3 > 0), "x") for i in range(600)]
    rows += [(1000 + i, rows[1][1], "x") for i in range(300)] + [(None, rows[0][1], None), (2000, None, "x"), (2001, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    labels = [(i, int(i % 3 > 0)) for i in range(0, 600, 2)] + [(None, 1), (3, None), (5000, 1), (0, 0), (0, 0)]
    voters = neighbours.fit_voters(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    assert len(voters.labels) == 300
    scored = neighbours.score_texts(docs, voters)
    assert scored.columns == ["doc_id", "text", "score"]
    got = {r.doc_id: r.score for r in scored.collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.7) == (i % 3 > 0) for i in range(1, 600, 2)]) > 0.97
    assert got[None] == got[0] and got[1000] == got[1299] == got[1]
    assert got[2000] == got[2001] == pytest.approx(2 / 3)


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in neighbours.score_texts(docs, neighbours.fit_voters(docs, labels)).collect()] == [0.5]
    voters = neighbours.fit_voters(docs.limit(0), labels)
    assert neighbours.score_texts(docs.limit(0), voters).count() == 0


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = queries.quality_scores(spark, folder).join(queries.table(spark, folder, "labels"), "doc_id").where("held_out")
    right = [r.predicted == r.quality for r in scored.collect()]
    assert len(right) > 900 and np.mean(right) > 0.98
