"""Passages that an earlier document holds too: byte strings of a threshold length, removed exactly.

Suffixes are sorted only as deep as the threshold, most significant digit
first.  The first digit is a run of ``DIGIT`` bytes and is looked up only where
its hash is the least of the threshold window around it, so equal windows look
up the same place.  Groups with one holder end there.  If all holders agree on
everything within reach of the digit, the group is settled as well.  The second
digit, the rest of each window, is sorted only for what is left, mostly the
ends of repeated passages.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.llm.blocks import SENT, answers_of, ask, grouped, in_blocks, keys_to_send, replies
from debitflow.llm.bytegrid import TextSlice, distinct, members, mix, powers, repeated, slices, span_hash

LENGTH = 50
DIGIT = 16
BLOCK_BYTES = 4 << 20
_LOW = np.uint64(0xFFFFFFFF)
SETTLED, EARLIER, OPEN = 0, 1, 3


class Places:
    """Where the texts of a slice look up their first digit, and the windows that depend on each place.

    ``begin`` to ``end`` (exclusive) are the first bytes of those windows.
    """

    def __init__(self, ids: np.ndarray, texts: TextSlice):
        self.texts, self.prefix = texts, texts.prefix_hash()
        self.keys = self.around = np.zeros(0, np.uint64)
        self.begin = self.end = self.ids = np.zeros(0, np.int64)
        n = len(texts.data)
        if n < LENGTH:
            return
        digit = (self.prefix[DIGIT:] - self.prefix[:-DIGIT]) * powers(n + 1)[1][:n + 1 - DIGIT]
        least = (mix(digit) & ~_LOW) | np.arange(len(digit), dtype=np.uint64)
        reach, width = LENGTH - DIGIT + 1, 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[:width - reach], least[reach - width:])
        whole = np.ones(len(least), bool)  # windows inside one text
        late = (texts.offsets[1:-1, None] - np.arange(1, LENGTH)).ravel()
        whole[late[(late >= 0) & (late < len(whole))]] = False
        at = np.where(whole, (least & _LOW).astype(np.int64), -1)
        turn = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        end = np.append(turn[1:], len(at))
        held = at[turn] >= 0
        self.begin, self.end = turn[held], end[held]
        place = at[self.begin]
        self.keys = mix(digit[place] + np.uint64(DIGIT))
        self.around = span_hash(self.prefix, self.begin, self.end - 1 + LENGTH) & _LOW | np.uint64(1)
        self.ids = ids[np.searchsorted(texts.offsets, self.begin, "right") - 1]

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and hash of every window of the chosen places, and the document it lies in."""
        size = (self.end - self.begin)[chosen]
        first = np.repeat(self.begin[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return first, span_hash(self.prefix, first, first + LENGTH), np.repeat(self.ids[chosen], size)


def _places(block: pa.Table) -> list[Places]:
    out = []
    for chunk in block.select(["doc_id", "text"]).combine_chunks().to_batches():
        ids = chunk.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        out += [Places(ids[t.first:t.first + len(t)], t) for t in slices(chunk.column("text"))]
    return out


def _first_digits(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    places = _places(block)
    keys, around = (np.concatenate([getattr(p, n) for p in places]) for n in ("keys", "around"))
    order, starts = grouped(keys)
    if not len(keys):
        return keys, around
    around = around[order]
    low, high = np.minimum.reduceat(around, starts), np.maximum.reduceat(around, starts)
    return keys[order][starts], np.where(low == high, low, 0)


def _settle(keys: np.ndarray, around: np.ndarray, _blocks: np.ndarray) -> np.ndarray:
    order, starts = grouped(keys)
    sizes = np.diff(np.append(starts, len(keys)))
    low, high = np.minimum.reduceat(around[order], starts), np.maximum.reduceat(around[order], starts)
    agreed = (low == high) & (low > 0)
    state = np.repeat(np.where(sizes == 1, SETTLED, np.where(agreed, EARLIER, OPEN)), sizes)
    state[starts[agreed]] = SETTLED  # the first block has no earlier one
    out = np.empty(len(keys), "u1")
    out[order] = state
    return out


def _held_earlier(keys: np.ndarray, _values: np.ndarray, _blocks: np.ndarray) -> np.ndarray:
    order, starts = grouped(keys)
    later = np.ones(len(keys), "u1")
    later[order[starts]] = 0
    return later


def _states(places: list[Places], answers: pa.Table) -> list[np.ndarray]:
    known = distinct(np.concatenate([p.keys for p in places]))
    states = answers_of(answers, "u1")
    return [states[np.searchsorted(known, p.keys)] if len(p.keys) else np.zeros(0, "u1") for p in places]


def _open_windows(block: pa.Table, answers: pa.Table) -> np.ndarray:
    """The windows of a block whose second digit other blocks must see."""
    places = _places(block)
    keys = [p.windows(s == OPEN)[1] for p, s in zip(places, _states(places, answers), strict=True)]
    return distinct(np.concatenate(keys))


def _cut(block: pa.Table, answers: pa.Table, carried: bool) -> pa.Table:
    """Measures, digest and remaining text of each document of a block."""
    places = _places(block)
    step = pc.equal(answers.column("digit"), 1)
    states = _states(places, answers.filter(step))
    earlier = answers_of(answers.filter(pc.invert(step)), "u1").astype(bool)
    asked = distinct(np.concatenate([p.windows(s == OPEN)[1] for p, s in zip(places, states, strict=True)]))
    asked = asked[earlier]

    # Within the block, the smallest id that holds a window keeps it.
    twice = distinct((k := np.concatenate([p.keys for p in places]))[repeated(k)])
    shared = [p.windows(members(p.keys, twice)) for p in places]
    hashes, ids = (np.concatenate([w[i] for w in shared]) for i in (1, 2))
    order, starts = grouped(hashes)
    least = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(ids)))) if len(ids) else ids
    later = np.zeros(len(ids), bool)
    later[order] = ids[order] > least

    columns: dict[str, list] = {n: [] for n in ("n_removed", "n_spans", "kept_sha256", "text")}
    done = 0
    for p, s, (inside, _, _) in zip(places, states, shared, strict=True):
        step = np.zeros(len(p.texts.data) + 1, np.int64)
        np.add.at(step, p.begin[s == EARLIER], 1)
        np.add.at(step, p.end[s == EARLIER] - 1 + LENGTH, -1)
        first, keys, _ = p.windows(s == OPEN)
        for at in (first[members(keys, asked)], inside[later[done:done + len(inside)]]):
            np.add.at(step, at, 1)
            np.add.at(step, at + LENGTH, -1)
        done += len(inside)
        gone = np.cumsum(step)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = p.texts.offsets[:-1][p.texts.offsets[:-1] < len(gone)]
        begins[edges] = gone[edges]
        columns["n_removed"].append(p.texts.per_text(gone))
        columns["n_spans"].append(p.texts.per_text(begins))
        for a, b in zip(p.texts.offsets[:-1], p.texts.offsets[1:], strict=True):
            kept = p.texts.data[a:b][~gone[a:b]].tobytes()
            columns["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            if carried:
                columns["text"].append(kept.decode("utf-8", "ignore"))
    text = block.column("text")
    out = {"doc_id": block.column("doc_id"), "n_bytes": pc.binary_length(text).fill_null(0).cast(pa.int64()),
           "n_removed": np.concatenate(columns["n_removed"]), "n_spans": np.concatenate(columns["n_spans"]),
           "kept_sha256": columns["kept_sha256"]}
    return pa.table(out | ({"text": columns["text"], "row": block.column("row")} if carried else {}))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             carry: list[str] | None = None) -> DataFrame:
    """Columns doc_id, n_bytes, n_removed, n_spans and kept_sha256, one row per row of ``docs``.

    A byte of the UTF-8 text goes if a string of 50 bytes that covers it also
    starts in a document with a smaller id.  Strings never cross documents and
    are judged on the texts as given.  n_spans counts the maximal removed runs,
    the digest is that of the remaining bytes.  With ``carry``, column text has
    what remains (a character cut in two goes whole) and column row a struct of
    the named columns.  Null and empty texts have zero bytes.  A null id counts
    as larger than all others; rows with equal ids take nothing from each other.
    """
    blocks = in_blocks(docs, id_col, text_col, BLOCK_BYTES, carry)
    texts = blocks.rows  # the same columns in every step, so that Spark deals the texts out once
    digits = ask(texts, _first_digits, _settle, blocks.n_bytes / 17, "u4")
    n_windows = blocks.n_bytes / 20

    def send_windows(block: pa.Table, answers: pa.Table) -> pa.Table:
        held = block.num_rows > 0
        return keys_to_send(block.column("block")[0].as_py() if held else 0,
                            _open_windows(block, answers) if held else np.zeros(0, np.uint64), None, n_windows, width=7)

    # Sent straight to the buckets: the windows are several times as large as the texts they come from.
    windows = texts.groupBy("block").cogroup(digits.groupBy("block")).applyInArrow(send_windows, SENT)
    rest = replies(windows, _held_earlier, width=7)
    answers = digits.withColumn("digit", F.lit(1)).unionByName(rest.withColumn("digit", F.lit(2)))
    fields = [T.StructField("doc_id", T.LongType()), *(T.StructField(n, T.LongType()) for n in (
        "n_bytes", "n_removed", "n_spans")), T.StructField("kept_sha256", T.StringType())]
    if carry:
        fields += [T.StructField("text", T.StringType()), blocks.rows.schema["row"]]
    schema, carried = T.StructType(fields), bool(carry)

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _cut(block, answers, carried)

    return blocks.rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text_col``; all other columns as they were."""
    others = [c for c in docs.columns if c != text_col]
    cut = remove_repeated_passages(docs, id_col, text_col, others)
    return cut.select(*(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
