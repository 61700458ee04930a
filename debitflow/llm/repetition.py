"""Quality rules on repetition: how much of a text stands in duplicated word runs and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.llm.bytegrid import TextSlice, mix, ngram_hash, repeated, slices, span_hash

#: Largest share of a text's characters that may stand in duplicated runs of so many words.
RUN_LIMITS = {4: 0.40, 6: 0.35, 8: 0.30, 10: 0.30}
#: Largest share of characters in lines that repeat an earlier line, and of symbols per word.
LINE_LIMIT = 0.30
SYMBOL_LIMIT = 0.25
#: Base rules: fewest words, and largest percentage of words in repeated windows of 8 words.
MIN_WORDS = 20
WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

MEASURES = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField(n, T.BooleanType()) for n in ("base_failed", "kept")]
    + [T.StructField(n, T.DoubleType()) for n in ("dup_line_share", *(f"dup_share_{k}" for k in RUN_LIMITS))])


def _measure(texts: TextSlice) -> dict[str, np.ndarray]:
    data, rows = texts.data, len(texts)
    prefix = texts.prefix_hash()
    first, end, text = texts.words()
    letters = np.zeros(len(data) + 1, np.int64)  # code points before each byte
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    chars = letters[end] - letters[first]

    def per_text(of: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weight, rows).astype(np.int64)

    out = {"n_words": per_text(text), "word_chars": per_text(text, chars),
           "n_symbols": texts.per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))}
    most = np.maximum(out["word_chars"], 1)

    words = span_hash(prefix, first, end)
    for k in RUN_LIMITS:
        runs = ngram_hash(words, k)
        at = np.flatnonzero(text[:len(runs)] == text[k - 1:]) if len(runs) else np.zeros(0, np.int64)
        at = at[repeated(runs[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1)))]
        step = np.zeros(len(words) + 1, np.int64)
        step[at] += 1
        step[at + k] -= 1
        covered = np.cumsum(step)[:-1] > 0
        out[f"dup_share_{k}"] = per_text(text[covered], chars[covered]) / most
        if k == WINDOW:
            out["n_repeat_words"] = per_text(text[covered])

    breaks = np.flatnonzero(data == 0x0A)
    begins = np.union1d(texts.offsets[:-1], breaks + 1)
    begins = begins[begins < len(data)]
    ends = np.minimum(np.append(begins[1:], len(data)), len(data))
    ends = ends - (data[ends - 1] == 0x0A) if len(ends) else ends
    counted = np.searchsorted(first, ends) > np.searchsorted(first, begins)  # lines with a word
    begins, ends = begins[counted], ends[counted]
    of = np.searchsorted(texts.offsets, begins, "right") - 1
    _, earliest = np.unique(span_hash(prefix, begins, ends) ^ mix(of.astype(np.uint64) + np.uint64(1)),
                            return_index=True)
    later = np.ones(len(begins), bool)
    later[earliest] = False
    out["n_dup_lines"] = per_text(of[later])
    total = np.append(0, np.cumsum(chars))
    line_chars = total[np.searchsorted(first, ends)] - total[np.searchsorted(first, begins)]
    out["dup_line_share"] = per_text(of[later], line_chars[later]) / most

    n = out["n_words"]
    out["base_failed"] = (n < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
    out["kept"] = (~out["base_failed"] & (out["dup_line_share"] <= LINE_LIMIT)
                   & (out["n_symbols"] <= SYMBOL_LIMIT * n))
    for k, limit in RUN_LIMITS.items():
        out["kept"] &= out[f"dup_share_{k}"] <= limit
    return out


def measure_repetition(docs: DataFrame, text_col: str = "text", into: str = "repetition") -> DataFrame:
    """``docs`` with a struct column ``into`` (see ``MEASURES``) of counts, shares and the verdict.

    Words lie between white space; rolling hashes find runs of several lengths
    that a text holds twice or more and the lines that equal an earlier line of
    it.  Whole texts count.  A null or empty text has no words and fails.
    Other columns, repeated rows and their order pass through; an existing
    column named ``into`` is replaced.  No shuffle takes place.
    """
    docs = docs.drop(into)
    names = docs.columns
    at = names.index(text_col)

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measure(s) for s in slices(batch.column(at))]
            if parts:
                values = [pa.array(np.concatenate([p[f.name] for p in parts])) for f in MEASURES]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.StructArray.from_arrays(values, [f.name for f in MEASURES])],
                    names=[*names, into])

    return docs.mapInArrow(annotate, T.StructType([*docs.schema.fields, T.StructField(into, MEASURES)]))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their own columns."""
    name = "repetition"
    while name in docs.columns:
        name += "_"
    return measure_repetition(docs, text_col, name).where(F.col(f"{name}.kept")).select(*docs.columns)
