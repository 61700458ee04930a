"""Questions that every block of documents asks about keys of the whole corpus.

Word runs, byte windows and set signatures are far more numerous than
documents.  Moving each as a row of its own costs many times its size, so a
block of documents (some megabytes of text, in order of document id) sends one
packed, sorted array of distinct keys to each key bucket instead.  The bucket
meets the keys of all blocks, works out an answer for each and returns the
answers, again packed, to the blocks.  A key held by a third of all documents
arrives once per block, not once per document.

Blocks and buckets grow in number with the text, not in size, so a task needs
the same memory at every scale.  All of it is plain shuffles, so a lost
executor only repeats its own part.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
KEYS_PER_BUCKET = 2 << 20


@dataclass
class Blocks:
    """``rows`` has columns block, doc_id and text, dealt out by block."""

    rows: DataFrame
    n_bytes: int


def in_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              block_bytes: int = BLOCK_BYTES, carry: list[str] | None = None) -> Blocks:
    """Deal documents into blocks so that ids never decrease from one block to the next.

    Rows with equal ids share a block.  A null id comes after all others.
    Columns named in ``carry`` go along in a struct column row.
    """
    extra = [F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row")] if carry else []
    docs = docs.select(*extra, F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = math.ceil((n_bytes + 1) / block_bytes)
    cuts = docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    splits = [-math.inf, *sorted({0.0, *map(float, cuts)}), math.inf]
    placed = Bucketizer(splits=splits, inputCol="at", outputCol="part", handleInvalid="keep").transform(
        docs.withColumn("at", F.col("doc_id").cast("double")))
    rows = placed.select(F.coalesce(F.col("part").cast("int"), F.lit(len(splits))).alias("block"), "doc_id", "text",
                         *(["row"] if carry else []))
    return Blocks(rows.repartition("block"), n_bytes)


def bucket_bits(n_keys: float) -> int:
    """How many leading key bits name the bucket, for about ``KEYS_PER_BUCKET`` keys in each."""
    return max(3, math.ceil(math.log2(max(1.0, n_keys / KEYS_PER_BUCKET))))


def pack(keys: np.ndarray, bits: int, width: int) -> bytes:
    """The ``width`` bytes that follow the bucket bits of each key, byte by byte (sorted keys compress)."""
    rest = (keys << np.uint64(bits)).view(np.uint8).reshape(-1, 8)
    return np.ascontiguousarray(rest[:, 8 - width:].T).tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    whole = np.zeros((len(packed) // width, 8), np.uint8)
    whole[:, 8 - width:] = np.frombuffer(packed, np.uint8).reshape(width, -1).T
    return whole.view(np.uint64)[:, 0]


#: Takes the rows of a block; returns its distinct keys in order, with a value for each (or None).
KeysOf = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]
#: Takes a bucket's keys, their values and the blocks that sent them; returns an answer for each.
Answer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


#: The columns in which blocks send their keys to the buckets.
SENT = "bucket int, block int, keys binary, values binary"


def bytewise(values: np.ndarray) -> bytes:
    """Numbers as all their first bytes, then all their second ones: mostly small counts compress well so."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_bytewise(packed: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(dtype)[:, 0]


def keys_to_send(block: int, keys: np.ndarray, values: np.ndarray | None, n_keys: float, value_type: str = "u1",
                 width: int = 5) -> pa.Table:
    """The distinct, ordered keys of a block as rows of ``SENT``, one for each bucket; see ``ask``."""
    bits = bucket_bits(n_keys)
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.searchsorted(bucket, np.arange((1 << bits) + 1))
    held = np.flatnonzero(cuts[1:] > cuts[:-1])
    parts = [slice(cuts[b], cuts[b + 1]) for b in held]
    return pa.table({
        "bucket": pa.array(held, pa.int32()), "block": pa.array(np.full(len(held), block), pa.int32()),
        "keys": pa.array([pack(keys[p], bits, width) for p in parts], pa.binary()),
        "values": pa.array([b"" if values is None else bytewise(values[p].astype(value_type)) for p in parts],
                           pa.binary())})


def replies(sent: DataFrame, answer: Answer, value_type: str = "u1", width: int = 5) -> DataFrame:
    """Columns block, bucket and answers to the keys in ``sent``, which has the columns ``SENT``."""

    def meet(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        keys = [unpack(k, width) for k in bucket.column("keys").to_pylist()]
        sizes = np.array([len(k) for k in keys])
        values = np.concatenate([from_bytewise(v, value_type) for v in bucket.column("values").to_pylist()])
        blocks = np.repeat(bucket.column("block").to_numpy(), sizes)
        answers = answer(np.concatenate(keys), values, blocks)
        ends = np.cumsum(sizes)
        return pa.table({
            "block": bucket.column("block"), "bucket": bucket.column("bucket"),
            "answers": pa.array([bytewise(answers[e - n:e]) for e, n in zip(ends, sizes, strict=True)], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(meet, "block int, bucket int, answers binary")


def ask(rows: DataFrame, keys_of: KeysOf, answer: Answer, n_keys: float, value_type: str = "u1",
        width: int = 5) -> DataFrame:
    """Columns block, bucket and answers (see ``answers_of``).

    ``rows`` are grouped by their column block.  ``n_keys`` estimates the keys
    of all blocks.  Keys are compared by their bucket and ``width`` more bytes:
    with 5, about two in a million keys meet another key by chance at any scale.
    """

    def send(block: pa.Table) -> pa.Table:
        return keys_to_send(block.column("block")[0].as_py(), *keys_of(block), n_keys, value_type, width)

    return replies(rows.groupBy("block").applyInArrow(send, SENT), answer, value_type, width)


def answers_of(answers: pa.Table, dtype: str) -> np.ndarray:
    """The answers to one block, in the order of its keys."""
    parts = [from_bytewise(a, dtype) for a in answers.sort_by("bucket").column("answers").to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal keys together (earlier blocks first), and the start of each group in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else order


def total_of_key(keys: np.ndarray, values: np.ndarray, _blocks: np.ndarray) -> np.ndarray:
    """Answer with the sum of the values that all blocks sent for the key."""
    order, starts = grouped(keys)
    sums = np.add.reduceat(values[order].astype(np.int64), starts)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(sums, np.diff(np.append(starts, len(keys))))
    return out
