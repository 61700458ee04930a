"""Text quality by vote of the nearest labelled texts in a latent-semantic space.

A text becomes the weights of two kinds of terms: runs of three bytes, and word
shapes (length, first character and whether the word repeats the one before).
Rare terms weigh more; how many texts hold a term is counted over all of them.
The leading singular vectors of a bounded labelled sample span the latent
space.  Sample and singular vectors are small and go to every task, which
compares its texts with the whole sample, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.llm.bytegrid import TextSlice, slices, span_hash

#: Byte runs are hashed into so many terms (a power of two); word shapes have terms of their own.
RUN_BITS = 12
RUNS = 1 << RUN_BITS
SHAPES = 64
#: Most labelled texts that vote, dimensions of the latent space, and neighbours heard for a text.
MOST_LABELLED = 2048
DIMENSIONS = 64
NEIGHBOURS = 15
#: A neighbour's vote weighs its cosine to this power.
SHARPNESS = 4
#: Texts compared at a time, and bytes of a text read at a time.
BLOCK_ROWS = 256
WINDOW_BYTES = 1 << 20
_RUN_MIX = np.array([0x1F1F1F1F, 0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
#: Kinds of first characters: lower case or not ASCII 0, upper case 1, digits 2, others 3.
_KINDS = np.full(256, 3, np.int64)
_KINDS[97:123], _KINDS[128:], _KINDS[65:91], _KINDS[48:58] = 0, 0, 1, 2


def count_terms(texts: TextSlice) -> np.ndarray:
    """How often each text holds each term, one row per text."""
    counts = np.zeros((len(texts), RUNS + SHAPES), np.float32)
    for at in range(0, max(len(texts.data) - 2, 0), WINDOW_BYTES):
        data = texts.data[at:at + WINDOW_BYTES + 2].astype(np.uint32)
        runs = (data[:-2] * _RUN_MIX[0]) ^ (data[1:-1] * _RUN_MIX[1]) ^ (data[2:] * _RUN_MIX[2])
        runs = (runs * _RUN_MIX[3]) >> np.uint32(32 - RUN_BITS)
        first = np.searchsorted(texts.offsets, at, "right") - 1
        last = np.searchsorted(texts.offsets, at + len(runs) - 1, "right") - 1
        edges = np.clip(texts.offsets[first:last + 2] - at, 0, len(runs))
        text = np.repeat(np.arange(last - first + 1), np.diff(edges))
        ends = texts.offsets[np.searchsorted(texts.offsets, at, "right"):np.searchsorted(texts.offsets, at + len(data))] - at
        inside = np.ones(len(runs) + 2, bool)  # runs that do not cross into the next text
        inside[ends - 1] = inside[np.maximum(ends - 2, 0)] = False
        inside = inside[:len(runs)]
        both = np.bincount((text * RUNS + runs)[inside], minlength=(last - first + 1) * RUNS)
        counts[first:last + 1, :RUNS] += both.reshape(-1, RUNS)
    begin, end, text = texts.words()
    if len(begin):
        words = span_hash(texts.prefix_hash(), begin, end)
        again = np.append(False, (words[1:] == words[:-1]) & (text[1:] == text[:-1]))
        shape = again * (SHAPES // 2) + np.minimum(end - begin - 1, 7) * 4 + _KINDS[texts.data[begin]]
        counts[:, RUNS:] = np.bincount(text * SHAPES + shape, minlength=len(texts) * SHAPES).reshape(-1, SHAPES)
    return counts


@dataclass
class Voters:
    """Labelled texts in the latent space, and what takes other texts there."""

    rarity: np.ndarray
    axes: np.ndarray
    places: np.ndarray
    labels: np.ndarray

    def locate(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts in the latent space; zero for a text without terms."""
        return _unit(_weigh(counts, self.rarity) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the neighbours' votes that say 1; the sample's share for a text like none of them."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.locate(counts) @ self.places.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) ** SHARPNESS
        total = votes.sum(axis=1)
        said = (votes * self.labels[near]).sum(axis=1)
        return np.where(total > 0, np.minimum(said / np.where(total > 0, total, 1), 1), self.labels.mean())


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Dampened counts times rarity; both kinds of terms weigh the same."""
    weights = np.log1p(counts) * rarity
    return np.hstack([_unit(weights[:, :RUNS]), _unit(weights[:, RUNS:])])


def _blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    for part in slices(texts, max_rows=BLOCK_ROWS):
        yield count_terms(part)


def _rarity(texts: DataFrame) -> np.ndarray:
    """Logarithm of one in how many texts holds each term, plus one."""
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = 0, np.zeros(RUNS + SHAPES, np.int64)
        for batch in batches:
            rows += len(batch)
            for counts in _blocks(batch.column(0)):
                held += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(held)), pa.int32()), pa.array([rows, *held])], ["term", "texts"])

    found = texts.mapInArrow(holders, "term int, texts long").groupBy("term").agg(F.sum("texts")).collect()
    rows, *held = [n for _, n in sorted(found)] or [0] * (RUNS + SHAPES + 1)
    return (np.log((1 + rows) / (1 + np.array(held))) + 1).astype(np.float32)


def fit_voters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "label", most: int = MOST_LABELLED) -> Voters:
    """Learn from the texts of ``docs`` whose id is in ``labels`` with the label 0 or 1.

    At most ``most`` labelled ids vote, chosen by a hash of the id; rarity is
    counted over all texts.  Null ids and labels do not count, of an id with
    several labels the largest does, and of one with several texts the first in
    their order.  Without labelled texts every score is 0.5.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for counts in _blocks(batch.column(2)):
                rows = batch.slice(at, len(counts))
                at += len(counts)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array([c.tobytes() for c in counts])],
                                                 ["id", "label", "counts"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select(F.col("id").cast("string").alias("id"), "label", "text")
    sample = sorted(sample.mapInArrow(vectors, "id string, label int, counts binary").toLocalIterator())
    first = {r.id: r for r in reversed(sample)}
    rarity, kept = _rarity(texts.select("text")), [first[i] for i in sorted(first)]
    counts = np.array([np.frombuffer(r.counts, np.float32) for r in kept]).reshape(len(kept), RUNS + SHAPES)
    weights = _weigh(counts, rarity)
    size = min(DIMENSIONS, *weights.shape)
    axes = np.linalg.eigh(weights @ weights.T)[1][:, ::-1][:, :size] if size else np.zeros((0, 0), np.float32)
    axes = np.linalg.qr(weights.T @ axes)[0].astype(np.float32)
    return Voters(rarity, axes, _unit(weights @ axes), np.array([r.label for r in kept], np.float64))


def score_texts(docs: DataFrame, voters: Voters, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the column ``into``: from 0 to 1, higher where label 1 is likelier.

    Whole texts count, and equal texts score the same.  A null or empty text
    gets the sample's share of label 1.  Other columns pass through; an
    existing column named ``into`` is replaced.  No shuffle takes place.
    """
    docs = docs.drop(into)
    names, at = docs.columns, docs.columns.index(text_col)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = np.concatenate([voters.score(counts) for counts in _blocks(batch.column(at))])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*names, into])

    return docs.mapInArrow(vote, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))
