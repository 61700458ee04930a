"""Documents that hold benchmark items, also reworded: latent semantic retrieval, then word-sequence checks.

Passages are overlapping windows of words, weighted by inverse passage
frequency over all documents, but never with nothing: an item that many
documents hold makes its own words common.  A randomised SVD of the passage matrix (its
products are summed over all documents on the executors) gives a latent space;
passages near an item there are compared with it word by word.  Items that can
be held with hardly a rare word are compared wherever enough of their words stand.  Only words of
the benchmark can bring a passage near an item, so the matrix has one column
for each of them, and texts are read once: their words are stored as numbers of
benchmark words, 0 for any other.  Benchmarks are handled in blocks of items, which bounds what
tasks and the driver hold.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitflow.llm.bytegrid import LOWER, slices, span_hash
from debitflow.session import cut_lineage

BLOCK_ITEMS = 256
#: Words from one passage's start to the next; passages are three steps long.
STEP = 32
#: Words in more than this share of all steps tell little about where an item is.
COMMON = 0.01
MIN_WEIGHT = 0.1
MIN_COSINE = 0.35
MIN_LCS = 0.65
#: Copies of an item hold at least so many of its rare words, or its place in the latent space doesn't count.
MIN_RARE = 2
OVERSAMPLE = 16
NUMBERED = "ids array<long>, sizes array<int>, terms binary"
PAIRS = "doc_id long, item_id long, first_word long, cosine double, lcs_share double"


def _word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, word hashes and the text of each word, slice by slice."""
    for part in slices(texts):
        part.data = LOWER[part.data]
        first, end, text = part.words()
        yield part.first, len(part), span_hash(part.prefix_hash(), first, end), text


def _row_sums(values: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values[rows]`` from each start to the next, whole rows at a time (``reduceat`` goes by column)."""
    sizes = np.diff(np.append(starts, len(rows)))
    order = np.argsort(-sizes, kind="stable")
    first = starts[order]
    total = np.zeros((len(starts), *values.shape[1:]), values.dtype)
    for k, n in enumerate(np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))):
        total[:n] += values[rows[first[:n] + k]]
    out = np.empty_like(total)
    out[order] = total
    return out


class Passages:
    """The passages of some texts, one starting at each step; two empty steps follow each text.

    ``step`` and ``term`` list the distinct terms of each step that are ``asked`` for, in order.
    """

    def __init__(self, terms: np.ndarray, sizes: np.ndarray, asked: np.ndarray):
        self.begin = np.append(0, np.cumsum(sizes))  # first word of each text
        self.base = np.append(0, np.cumsum(-(-sizes // STEP) + 2))
        hit = np.flatnonzero(asked[terms])
        of = np.searchsorted(self.begin, hit, "right") - 1
        step = self.base[of] + (hit - self.begin[of]) // STEP
        self.step, self.term = np.divmod(np.unique(step * len(asked) + terms[hit]), len(asked))
        self.steps = int(self.base[-1])

    def sums(self, values: np.ndarray, only: np.ndarray | None = None) -> np.ndarray:
        """Sum of the terms' rows of ``values`` in the steps of each passage, or of the passages ``only``."""
        step, term = self.step, self.term
        if only is not None:
            wanted = np.zeros(self.steps + 2, bool)
            wanted[only[:, None] + np.arange(3)] = True
            step, term = step[wanted[step]], term[wanted[step]]
        out = np.zeros((self.steps, *values.shape[1:]), values.dtype)
        starts = np.flatnonzero(np.diff(step, prepend=-1))
        out[step[starts]] = _row_sums(values, term, starts)
        out[:-2] += out[1:-1] + out[2:]
        out[self.base[1:] - 1] = out[self.base[1:] - 2] = 0  # these reach into the next text
        return out if only is None else out[only]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Ids, numbers of words and all terms of the texts in each row."""
    for ids, sizes, terms in zip(*(batch.column(c) for c in ("ids", "sizes", "terms")), strict=True):
        yield ids.values, sizes.values.to_numpy().astype(np.int64), np.frombuffer(terms.as_buffer(), np.uint32)


def _numbered(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """The texts' words as numbers in ``vocabulary`` from 1, or 0; a row holds texts of about a megabyte."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, words, text in _word_hashes(batch.column("text")):
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                terms = np.where(vocabulary[at] == words, at + 1, 0).astype(np.uint32)
                ends = np.array([0, rows], np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(ends, batch.column("doc_id").slice(row, rows)),
                    pa.ListArray.from_arrays(ends, np.bincount(text, minlength=rows).astype(np.int32)),
                    pa.array([terms.tobytes()])], names=["ids", "sizes", "terms"])

    return cut_lineage(docs.mapInArrow(number, NUMBERED))


def _summed(docs: DataFrame, measure: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
            shape: tuple[int, ...]) -> np.ndarray:
    """Add up what ``measure`` adds to an array of zeros in every task, given numbers of words and terms."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32 if len(shape) > 1 else np.float64)
        for batch in batches:
            for _, sizes, terms in _texts(batch):
                measure(sizes, terms, total)
        for row in range(0, len(total), 1024):
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int64()), pa.array([total[row:row + 1024].tobytes()])],
                                             names=["row", "part"])

    kind = np.float32 if len(shape) > 1 else np.float64

    def add(parts: pa.Table) -> pa.Table:
        total = functools.reduce(np.add, (np.frombuffer(p.as_buffer(), kind) for p in parts.column("part")))
        return pa.table({"row": parts.column("row")[:1], "part": pa.array([total.tobytes()])})

    # Two rounds of sums, so that no task adds up the parts of all others.
    schema = "row long, part binary"
    parts = docs.mapInArrow(work, schema)
    parts = parts.groupBy("row", F.pmod(F.spark_partition_id(), F.lit(64))).applyInArrow(add, schema)
    rows = parts.groupBy("row").applyInArrow(add, schema).orderBy("row").collect()
    return np.frombuffer(b"".join(bytes(r.part) for r in rows), kind).reshape(shape).astype(np.float64)


def _lcs(item: list[int], passage: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per item word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in passage:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def _holds(words: np.ndarray, answer: np.ndarray) -> bool:
    """Whether the answer's words stand together among ``words``."""
    return any(np.array_equal(words[i:i + len(answer)], answer) for i in np.flatnonzero(words == answer[0])) \
        if len(answer) else True


def _find(docs: DataFrame, items: list[tuple[int, str, str]]) -> DataFrame:
    """Pairs of documents with the items of one block."""
    empty = np.zeros(0, np.uint64)
    hashes = [next((w for *_, w, _ in _word_hashes(pa.array([t or ""]))), empty) for _, t, _ in items]
    answers = [next((w for *_, w, _ in _word_hashes(pa.array([a or ""]))), empty) for *_, a in items]
    vocabulary = np.unique(np.concatenate([*hashes, *answers, np.zeros(1, np.uint64)]))
    hashes, answers = ([np.searchsorted(vocabulary, w) + 1 for w in x] for x in (hashes, answers))
    # Long items go by pieces that fit into a passage together with a step.
    pieces = [(i, part) for i, w in enumerate(hashes) if len(w)
              for part in np.array_split(w, -(-len(w) // (2 * STEP)))]
    m = len(vocabulary) + 1
    own = np.zeros((len(pieces), m))
    for row, (_, words) in zip(own, pieces, strict=True):
        row[words] = 1
    asked = own.any(0)
    docs = _numbered(docs, vocabulary)

    def count(sizes: np.ndarray, terms: np.ndarray, total: np.ndarray) -> None:
        total[:m] += np.bincount(Passages(terms, sizes, asked).term, minlength=m)
        total[m] += np.sum(-(-sizes // STEP))

    frequency = _summed(docs, count, (m + 1,))
    n = max(frequency[m], 1.0)
    weights = np.where(asked, np.maximum(np.log((n + 1) / (frequency[:m] + 1)), MIN_WEIGHT), 0.0)
    # A passage that shares enough of a piece's words lacks few of its distinct ones.
    marked = own > 0
    lacking = np.array([int((1 - MIN_LCS) * len(w) + 1e-6) for _, w in pieces], np.int64)
    least = np.maximum(marked.sum(1) - lacking, 1)
    rare = frequency[:m] <= np.maximum(COMMON * n, 2)
    anywhere = (marked & rare).sum(1) - lacking < MIN_RARE
    # Eight pieces' counts add up in one number; none exceeds the words of a passage.
    counters = np.zeros((m, -(-len(pieces) // 8) * 8), np.uint8)
    counters[:, :len(pieces)] = marked.T
    counters = counters.view(np.uint64)
    own *= weights
    own /= np.linalg.norm(own, axis=1, keepdims=True)

    def multiply(basis: np.ndarray) -> np.ndarray:
        """The passages' Gram matrix times ``basis``; benchmark passages weigh as much as all others."""
        basis32 = (basis * weights[:, None]).astype(np.float32)

        def add(sizes: np.ndarray, terms: np.ndarray, total: np.ndarray) -> None:
            found = Passages(terms, sizes, asked)
            if not len(found.term):
                return
            norm = found.sums(weights ** 2)
            latent = found.sums(basis32)
            latent *= np.divide(1, norm, out=np.zeros(len(norm)), where=norm > 0)[:, None].astype(np.float32)
            latent[2:] += latent[1:-1] + latent[:-2]  # all passages that hold a step
            order = np.argsort(found.term, kind="stable")
            distinct, at = np.unique(found.term[order], return_index=True)
            total[distinct] += _row_sums(latent, found.step[order], at)

        out = _summed(docs, add, basis.shape) * weights[:, None]
        return out / max(np.linalg.norm(out), 1e-12) + own.T @ (own @ basis) / max(np.linalg.norm(own.T @ own), 1e-12)

    rank = min(m, len(pieces) + OVERSAMPLE)
    basis = np.linalg.qr(own.T @ np.random.default_rng(7).normal(size=(len(pieces), rank))
                         + 1e-3 * np.random.default_rng(8).normal(size=(m, rank)))[0]
    image = multiply(basis)
    basis = np.linalg.qr(image)[0]
    latent_items = own @ basis
    latent_items /= np.maximum(np.linalg.norm(latent_items, axis=1, keepdims=True), 1e-12)
    near = (basis * weights[:, None]).astype(np.float32), latent_items.astype(np.float32)
    words_of = [w.tolist() for _, w in pieces]
    item_of = [i for i, _ in pieces]
    ids = [i for i, *_ in items]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for of_row, sizes, terms in _texts(batch):
                best = {}
                found = Passages(terms, sizes, asked)
                # Words that stand in several steps count for each, so this only rules out.
                alike = found.sums(counters).view(np.uint8)[:, :len(pieces)] >= least
                passages = np.flatnonzero(alike.any(1))
                if not len(passages):
                    continue
                latent = found.sums(near[0], passages)
                latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
                cosine = latent @ near[1].T
                close, piece_of = np.nonzero(alike[passages] & ((cosine >= MIN_COSINE) | anywhere))
                row_of = np.searchsorted(found.base, passages[close], "right") - 1
                start_of = (passages[close] - found.base[row_of]) * STEP
                places = (found.begin[row_of] + start_of)[:, None] + np.arange(3 * STEP)
                inside = places < found.begin[row_of + 1][:, None]
                windows = np.sort(np.where(inside, terms[np.where(inside, places, 0)], 0) if len(close) else places)
                distinct = np.diff(windows, axis=1, prepend=0) != 0
                shared = (marked[piece_of[:, None], windows] & distinct).sum(1)
                for at in np.flatnonzero(shared >= least[piece_of]):
                    p, piece, row, start = (int(x[at]) for x in (close, piece_of, row_of, start_of))
                    words = terms[found.begin[row]:found.begin[row + 1]]
                    share = _lcs(words_of[piece], words[start:start + 3 * STEP].tolist()) / len(words_of[piece])
                    key = row, item_of[piece]
                    if share >= MIN_LCS and share > best.get(key, (0,))[0] and _holds(words, answers[key[1]]):
                        best[key] = share, start, float(cosine[p, piece])
                if best:
                    yield pa.RecordBatch.from_arrays([
                        of_row.take(pa.array([r for r, _ in best])), pa.array([ids[i] for _, i in best], pa.int64()),
                        pa.array([v[1] for v in best.values()], pa.int64()), pa.array([v[2] for v in best.values()]),
                        pa.array([v[0] for v in best.values()])],
                        names=["doc_id", "item_id", "first_word", "cosine", "lcs_share"])

    return docs.mapInArrow(match, PAIRS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               answer_col: str | None = None) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds a benchmark item, with place, cosine and shared words.

    A pair needs a passage near the item in the latent space whose words share
    a subsequence of 65 % of the item's; an item that can be so shared with fewer
    than two rare words needs only the subsequence.  With ``answer_col`` the document must
    hold the item's answer too.  Items of null, empty or blank text match
    nothing, nor do such documents.  Repeated rows give repeated pairs.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None)
    wanted = (benchmark.where(F.length(F.trim("text")) > 0)
              .select(F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")).distinct())
    found, block = docs.sparkSession.createDataFrame([], PAIRS), []
    for row in wanted.orderBy("item_id", "text").toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            found, block = found.unionByName(_find(docs, block)), []
    return found.unionByName(_find(docs, block)) if block else found


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of ``docs`` that hold no benchmark item."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(leaks, id_col, "left_anti").select(*docs.columns)
