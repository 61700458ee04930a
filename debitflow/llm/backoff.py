"""Language-model scores of documents: stupid backoff over word counts of the whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from debitflow.llm.blocks import answers_of, ask, in_blocks, total_of_key
from debitflow.llm.bytegrid import LOWER, TextSlice, distinct, mix, ngram_hash, slices, span_hash

BACKOFF = 0.4
#: Words in the longest runs that are counted.
ORDER = 3
#: The key under which blocks add up their number of words.
ALL_WORDS = np.zeros(1, np.uint64)
SCORES = "doc_id long, n_words long, n_pairs_seen long, log_score double, mean_log_score double"


def _ngrams(texts: TextSlice) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Keys of all words, pairs and triples, the words in which they end, and the text of each word."""
    texts.data = LOWER[texts.data]
    first, end, text = texts.words()
    words = span_hash(texts.prefix_hash(), first, end)
    keys, ends = [mix(words + np.uint64(1))], [np.arange(len(words))]
    for n in range(2, ORDER + 1):
        ends.append(np.flatnonzero(text[n - 1:] == text[:len(text) - n + 1]) + n - 1 if len(text) >= n else ends[0][:0])
        keys.append(mix(ngram_hash(words, n)[ends[-1] - n + 1] + np.uint64(n)))
    return keys, ends, text


def _slices(block: pa.Table) -> list[tuple[pa.Array, int, tuple]]:
    return [(chunk.column("doc_id").slice(t.first, len(t)), len(t), _ngrams(t))
            for chunk in block.combine_chunks().to_batches() for t in slices(chunk.column("text"), max_rows=4096)]


def _counts(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = [k for _, _, (keys, _, _) in _slices(block) for k in keys]
    keys, counts = np.unique(np.concatenate(parts), return_counts=True)
    return np.append(ALL_WORDS, keys), np.append(sum(len(p) for p in parts[::ORDER]), counts)


def _own(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own text."""
    both = (text.astype(np.uint64) << np.uint64(52)) | (keys >> np.uint64(12))
    _, at, counts = np.unique(both, return_inverse=True, return_counts=True)
    return counts[at]


def _score(block: pa.Table, totals: pa.Table) -> pa.Table:
    out = {n: [] for n in ("doc_id", "n_words", "n_pairs_seen", "log_score", "mean_log_score")}
    work = _slices(block) if block.num_rows else []
    if work:
        known = distinct(np.concatenate([k for _, _, (keys, _, _) in work for k in keys]))
        total = answers_of(totals, "i8")
        corpus, total = total[0], total[1:]
    for ids, rows, (keys, ends, text) in work:
        n = np.bincount(text, minlength=rows)
        elsewhere = [total[np.searchsorted(known, k)] - _own(k, text[e]) if len(k) else np.zeros(0)
                     for k, e in zip(keys, ends, strict=True)]
        rate = BACKOFF * np.maximum(elsewhere[0], 0.5) / np.maximum(corpus - n[text], 1)
        for order in range(1, ORDER):
            end, together = ends[order], elsewhere[order]
            seen = together > 0
            before = elsewhere[order - 1][np.searchsorted(ends[order - 1], end[seen] - 1)]
            if order > 1:
                rate[end[~seen]] *= BACKOFF
            rate[end[seen]] = together[seen] / np.maximum(before, together[seen])
        pairs = ends[1][elsewhere[1] > 0]
        score = np.bincount(text, np.log(rate), rows)
        for name, values in zip(out, (ids, n.astype(np.int64), np.bincount(text[pairs], minlength=rows).astype(np.int64),
                                      score, score / np.maximum(n, 1)), strict=True):
            out[name].append(pa.array(values))
    types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
    return pa.table({n: pa.chunked_array(v, t) for (n, v), t in zip(out.items(), types, strict=True)})


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the rest of the corpus predicts each document; one row per row of ``docs``.

    Words (lower-cased A-Z, cut at white space) and runs of two and three are
    counted over all documents; a document is scored by the counts less its
    own.  A word scores the share of the occurrences of the two words before it
    that it follows; if the triple is unknown elsewhere, 0.4 times the same share
    for the word before it; if the pair is unknown too, 0.4 times 0.4 times its
    own share of all words, an unknown word counting as half a word.  The first
    two words of a text have no triple and back off once less.  log_score sums the
    natural logarithms, mean_log_score divides by the words.  Null and empty texts have
    no words and score 0.  Each repeated row counts and is scored.
    """
    blocks = in_blocks(docs, id_col, text_col)
    totals = ask(blocks.rows, _counts, total_of_key, blocks.n_bytes / 4, "u4")
    return blocks.rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        lambda block, answers: _score(block, answers), SCORES)
