"""Documents whose word-shingle sets nearly agree: an exact Jaccard join by partition signatures.

Two sets with Jaccard similarity of at least 3/4 and sizes n and m differ in
at most (n + m) / 7 elements.  Sets of one size band split the shingle domain
into the same partitions, paired into groups; the subsets of a group that
leave one partition out are signatures, so a signature is the set's content in
one partition.  More partitions hold something than can differ, hence two
similar sets always share a signature.  A set near its band's end also signs
for the next band.

Of its signatures a set only needs the rarest (one more than can differ).
Counting all signatures first thus rids most documents of any partner, and
keeps passages that many documents share out of the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debitflow.llm.blocks import answers_of, ask, in_blocks, total_of_key
from debitflow.llm.bytegrid import LOWER, TextSlice, distinct, mix, ngram_hash, slices, span_hash
from debitflow.llm.components import components, tasks_for
from debitflow.session import cut_lineage

SHINGLE = 5
#: Partitions per element of the largest set in a band; smaller bands give each element its own.
PARTITIONS = 0.4
SMALL_BAND = 8
#: Unconnected pairs that may be compared at once; more first meet in turns.
MANY_PAIRS = 100_000
#: Turns go on while at least one in so many pairs that meet is similar.
FRUITFUL = 4
#: Document ids that may be sent to every task; beyond it they are joined.
MOST_SENT = 1_000_000
#: Leading sets that may be sent to every task; a set takes the room of several ids.
MOST_LEADERS_SENT = 250_000
#: Total size up to which sets are sent to every task instead of being shuffled for each pair.
MOST_SENT_BYTES = 8 << 20
#: First signatures of a set that tell whether a pair has met before.
FIRST_SIGNATURES = 24
#: 64-bit words of a set's parity marks.
MARKS = 8
#: Bytes of each element (52 bits) that travel with a set and are compared.
ITEM_BYTES = 5
#: How many parity marks of two sets differ.
DIFFER = " + ".join(f"bit_count(marks_a[{i}] ^ marks_b[{i}])" for i in range(MARKS))
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def _sums(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """64-bit sums of values by position, whatever their order."""
    low = np.bincount(at, (values & _LOW).astype(np.float64), n).astype(np.uint64)
    high = np.bincount(at, (values >> _HALF).astype(np.float64), n).astype(np.uint64)
    return low + (high << _HALF)


class Sets:
    """Shingle sets of one slice: ``of`` and ``items`` list each text's distinct shingles in order."""

    def __init__(self, texts: TextSlice):
        texts.data = LOWER[texts.data]
        first, end, text = texts.words()
        words = span_hash(texts.prefix_hash(), first, end)
        n_words = np.bincount(text, minlength=len(texts))
        runs, owners = [], []
        for n in range(1, SHINGLE + 1):
            hashes = ngram_hash(words, n)
            own = text[:len(hashes)]
            whole = (own == text[n - 1:]) if len(hashes) else np.zeros(0, bool)
            if n < SHINGLE:
                whole &= n_words[own] == n
            runs.append(mix(hashes[whole] + np.uint64(n)))
            owners.append(own[whole])
        owner, run = np.concatenate(owners).astype(np.uint64), np.concatenate(runs)
        both = distinct((owner << np.uint64(52)) | (run >> np.uint64(12)))
        self.of = (both >> np.uint64(52)).astype(np.int64)
        self.items = both & np.uint64((1 << 52) - 1)
        self.sizes = np.bincount(self.of, minlength=len(texts))

    def marks(self) -> np.ndarray:
        """Per text, for each of some bits, whether an odd number of elements falls on it.

        Two sets differ in at least as many elements as their marks in bits.
        """
        bits = 64 * MARKS
        at = self.of * bits + (self.items % np.uint64(bits)).astype(np.int64)
        odd = np.bincount(at, minlength=len(self.sizes) * bits) % 2
        return np.packbits(odd.astype(np.uint8)).view(np.int64)

    def signatures(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Signatures with the list each belongs to, and how many of each list a set needs.

        Text i has lists 4 * i to 4 * i + 3: of its own band and the next one,
        each by partitions and, where too few of those hold something, by elements.
        """
        n = self.sizes
        partner = 4 * n // 3
        own, upper = (np.frexp(np.maximum(x, 1))[1] - 1 for x in (n, partner))
        keys, lists, needed = [], [], np.zeros(4 * len(n), np.int64)
        for level, band in enumerate((own, upper)):
            active = (n > 0) if level == 0 else (n > 0) & (upper > own)
            largest = (2 << band) - 1
            differ = (n + np.minimum(partner, largest)) // 7
            parts = np.where(active & (band >= SMALL_BAND), np.ceil(PARTITIONS * largest).astype(np.int64), 0)
            seed = mix(band.astype(np.uint64) + np.uint64(977))

            begin = np.cumsum(parts) - parts
            chosen = parts[self.of] > 0
            of = self.of[chosen]
            z = mix(self.items[chosen] + seed[of])
            at = begin[of] + (((z >> _HALF) * parts[of].astype(np.uint64)) >> _HALF).astype(np.int64)
            held = np.bincount(at, minlength=parts.sum()) > 0
            owner = np.repeat(np.arange(len(n)), parts)[held]
            place = (np.flatnonzero(held) - begin[owner]).astype(np.uint64)
            keys.append(mix(_sums(mix(z), at, parts.sum())[held] + mix(place + seed[owner])))
            lists.append(4 * owner + 2 * level)
            too_few = active & (np.bincount(owner, minlength=len(n)) <= differ)
            needed[2 * level::4] = np.where(too_few, np.iinfo(np.int64).max, differ + 1)

            chosen = too_few[self.of]
            of = self.of[chosen]
            keys.append(mix(mix(self.items[chosen] + seed[of]) + np.uint64(1)))
            lists.append(4 * of + 2 * level + 1)
            needed[2 * level + 1::4] = n // 4 + 1
        return np.concatenate(keys), np.concatenate(lists), needed


def _packed(items: np.ndarray) -> np.ndarray:
    """The leading ``ITEM_BYTES`` bytes of each element, one element after the other."""
    leading = items >> np.uint64(52 - 8 * ITEM_BYTES)
    return np.ascontiguousarray(leading.view(np.uint8).reshape(-1, 8)[:, :ITEM_BYTES])


def _unpacked(packed: pa.BinaryScalar) -> np.ndarray:
    data = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, ITEM_BYTES)
    items = np.zeros((len(data), 8), np.uint8)
    items[:, :ITEM_BYTES] = data
    return items.view(np.uint64)[:, 0]


def _sets(block: pa.Table) -> Iterator[tuple[pa.Array, Sets]]:
    for chunk in block.combine_chunks().to_batches():
        for texts in slices(chunk.column("text"), max_rows=4096):
            yield chunk.column("doc_id").slice(texts.first, len(texts)), Sets(texts)


def _count_signatures(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [s.signatures()[0] for _, s in _sets(block)]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys, np.minimum(counts, 65535)


def _rare_first(keys: np.ndarray, lists: np.ndarray, needed: np.ndarray,
                uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the signatures to use (the rarest of each list, less those of one set only) and their ranks."""
    alone = np.bincount(lists[uses < 2], minlength=len(needed))
    left = needed - alone
    at = np.flatnonzero((uses > 1) & (left[lists] > 0))
    at = at[np.lexsort((keys[at], uses[at], lists[at]))]
    ordered = lists[at]
    rank = np.arange(len(at)) - np.searchsorted(ordered, ordered)
    chosen = rank < left[ordered]
    return at[chosen], (alone[ordered] + rank)[chosen]


PROFILE = ("doc_id long, n_shingles long, set_1 long, set_2 long, signatures array<long>, ranks array<int>, "
           "places array<long>, marks array<long>, items binary")


def _profile(block: pa.Table, counts: pa.Table) -> pa.Table:
    if not block.num_rows:
        return pa.table({n: pa.array([], t) for n, t in (
            ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_1", pa.int64()), ("set_2", pa.int64()),
            ("signatures", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int32())), ("places", pa.list_(pa.int64())),
            ("marks", pa.list_(pa.int64())), ("items", pa.binary()))})
    work = [(ids, s, s.signatures()) for ids, s in _sets(block)]
    known = distinct(np.concatenate([keys for _, _, (keys, _, _) in work]))
    uses = answers_of(counts, "i8")
    out = []
    for ids, s, (keys, lists, needed) in work:
        n = len(s.sizes)
        chosen, ranks = (_rare_first(keys, lists, needed, uses[np.searchsorted(known, keys)]) if len(keys)
                         else (lists, lists))
        reach = np.where(lists[chosen] // 2 % 2, 4 * s.sizes[lists[chosen] // 4] // 3, s.sizes[lists[chosen] // 4])
        by_element = reach < 1 << SMALL_BAND
        ranks = np.where(by_element, ranks, 0)
        # One order of all signatures, which for small sets is that of their ranks.
        places = keys[chosen] >> np.uint64(1)
        if len(keys):
            rare = uses[np.searchsorted(known, keys[chosen])].astype(np.uint64)
            places = np.where(by_element, (rare << np.uint64(46)) | (keys[chosen] >> np.uint64(18)), places)
        of = lists[chosen] // 4
        order = np.argsort(of, kind="stable")
        per = np.bincount(of, minlength=n)
        kept = per > 0
        items = _packed(s.items[kept[s.of]])
        ends = np.append(0, np.cumsum(np.where(kept, s.sizes, 0) * ITEM_BYTES)).astype(np.int32)
        begins = np.append(0, np.cumsum(per)).astype(np.int32)
        out.append(pa.table({
            "doc_id": ids, "n_shingles": s.sizes.astype(np.int64),
            "set_1": _sums(mix(s.items + np.uint64(1)), s.of, n).view(np.int64),
            "set_2": _sums(mix(s.items ^ np.uint64(0x5DEECE66D)), s.of, n).view(np.int64),
            "signatures": pa.ListArray.from_arrays(begins, keys[chosen][order].view(np.int64)),
            "ranks": pa.ListArray.from_arrays(begins, ranks[order].astype(np.int32)),
            "places": pa.ListArray.from_arrays(begins, places[order].view(np.int64)),
            "marks": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * MARKS, s.marks()),
            "items": pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(items)])}))
    return pa.concat_tables(out)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of pairs (a, b) those whose sets reach the similarity, compared element by element."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = _unpacked(x), _unpacked(y)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked[i] = 100 * both >= 75 * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    compared = pairs.select(F.col("a").alias("doc_id")).distinct().unionByName(
        pairs.select(F.col("b").alias("doc_id")).distinct()).distinct()
    if compared.count() <= MOST_SENT:
        compared = F.broadcast(compared)
    sets = cut_lineage(sets.select("doc_id", "items").join(compared, "doc_id", "left_semi"))
    if (sets.agg(F.sum(F.octet_length("items"))).first()[0] or 0) <= MOST_SENT_BYTES:
        sets = F.broadcast(sets)
    met = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("y")), "b")
           .join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("x")), "a"))
    return met.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _joined(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    """``groups`` after linking their members: only links between different groups are followed."""
    if groups is None:
        return components(links)
    for end in "ab":
        links = links.join(groups.withColumnRenamed("node", end), end, "left").withColumn(
            end, F.coalesce("component", end)).drop("component")
    merged = components(links.where("a != b").distinct()).toDF("component", "into")
    kept = groups.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    new = merged.join(groups, merged["component"] == groups["node"], "left_anti")
    return cut_lineage(kept.unionByName(new.toDF("node", "component")))


def _link(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups of holders of common signatures, after enough comparisons to connect all that are similar.

    A set has no common element before the rarest common one, so what follows
    that rank must hold the needed intersection.  For the smaller of two
    similar sets the rank then is low, a seventh of its size at most, and
    signatures without such a holder go.

    Comparing all pairs of a large group would still take the square of its
    size.  So in turns each document meets one holder of low rank for each of
    its signatures, while at least one in ``FRUITFUL`` such pairs is similar.
    The first turn draws the same few holders for all signatures, which connects
    most copies with few comparisons; later ones draw anew for each signature,
    so that a document meets many others at once.  Then all remaining pairs
    that can be similar and are still unconnected are compared.  Their parity
    marks tell most dissimilar ones apart within the join.  A pair that shares
    many signatures comes out of the join at the first of them; only where their
    ``FIRST_SIGNATURES`` have none in common, it comes out at each.
    """
    first = cut_lineage(shared.groupBy("doc_id").agg(F.slice(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "signature"))), lambda x: x["signature"]), 1, FIRST_SIGNATURES).alias("first")))
    shared = shared.drop("place")
    shared = shared.withColumn("low", F.expr("7 * rank <= n").cast("int"))
    tasks = tasks_for(shared.count())
    shared = shared.coalesce(tasks)
    turn, groups, fruitful = 0, None, True
    while True:
        if groups is None:
            placed = shared.withColumn("component", F.col("doc_id"))
        else:
            placed = (shared.join(groups, F.col("doc_id") == F.col("node"), "left")
                      .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))
        drawn = F.xxhash64("doc_id", *(["signature", F.lit(turn)] if turn else []))
        hub = F.struct((1 - F.col("low")).alias("high"), drawn.alias("drawn"),
                       "doc_id", "n", "rank", "component")
        open_ones = (placed.groupBy("signature", "component")
                     .agg(F.count("*").alias("all"), F.sum("low").alias("few"), F.min(hub).alias("hub"))
                     .groupBy("signature")
                     .agg(F.min("hub").alias("hub"), F.expr("sum(few) * sum(all) - sum(few * all)").alias("pairs"))
                     .where("pairs > 0"))
        placed = cut_lineage(placed.join(open_ones, "signature").coalesce(tasks))
        n_pairs = placed.dropDuplicates(["signature"]).agg(F.sum("pairs")).first()[0] or 0
        last = n_pairs <= MANY_PAIRS or not fruitful
        placed = placed.drop("pairs")
        if last:
            marked = placed.join(sets.select("doc_id", "marks").join(first, "doc_id"), "doc_id")
            a, b = (marked.select("signature", "low", *(F.col(c).alias(f"{c}_{x}") for c in (
                "doc_id", "component", "n", "rank", "marks", "first"))) for x in "ab")
            pairs = (a.where("low = 1").drop("low").join(b.drop("low"), "signature")
                     .where("component_a != component_b and "
                            "7 * least(n_a - rank_a, n_b - rank_b) >= 3 * (n_a + n_b) and "
                            f"7 * ({DIFFER}) <= n_a + n_b and "
                            "coalesce(get(array_intersect(first_a, first_b), 0), signature) = signature")
                     .select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b"))
                     .distinct())
        else:
            met = (placed.where("component != hub.component and "
                                "7 * least(n - rank, hub.n - hub.rank) >= 3 * (n + hub.n)")
                   .select(F.greatest("doc_id", "hub.doc_id").alias("a"), F.least("doc_id", "hub.doc_id").alias("b"),
                           (F.col("n") + F.col("hub.n")).alias("size")).distinct())
            for x in "ab":
                met = met.join(sets.select(F.col("doc_id").alias(x), F.col("marks").alias(f"marks_{x}")), x)
            pairs = met.where(f"7 * ({DIFFER}) <= size").select("a", "b")
        pairs = cut_lineage(pairs)
        found = cut_lineage(_similar(pairs, sets))
        groups = _joined(groups, found)
        if last:
            return groups
        fruitful = FRUITFUL * found.count() >= pairs.count()
        shared, turn = placed.drop("hub", "component"), turn + 1


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, n_shingles and component_id, one row per row of ``docs``.

    Texts are lower-cased (A-Z) and cut at white space; a set holds a text's
    distinct runs of five words, or all its words as one run if there are
    fewer.  Documents link when their sets have a Jaccard similarity of 0.75 or
    more; component_id is the smallest id reachable over links.  Null, empty
    and blank texts have an empty set and link with nothing; a null id keeps a
    null component.  Copies are represented by the smallest id, so a group of
    copies costs one comparison, and documents already known to be connected
    are not compared again.
    """
    blocks = in_blocks(docs, id_col, text_col)
    counts = ask(blocks.rows, _count_signatures, total_of_key, blocks.n_bytes / 8, "u2")
    profile = cut_lineage(blocks.rows.groupBy("block").cogroup(counts.groupBy("block"))
                          .applyInArrow(lambda block, replies: _profile(block, replies), PROFILE))
    of_set = ["set_1", "set_2", "n_shingles"]
    leaders = (profile.where("n_shingles > 0 and doc_id is not null").groupBy(*of_set)
               .agg(F.min("doc_id").alias("leader")))
    signing = profile.where("size(signatures) > 0 and doc_id is not null")
    signers = signing.groupBy(*of_set).agg(F.min("doc_id").alias("doc_id"))
    if signers.count() <= MOST_LEADERS_SENT:
        signers = F.broadcast(signers)
    holders = (signing.join(signers, [*of_set, "doc_id"], "left_semi")
               .select("doc_id", F.col("n_shingles").alias("n"), F.explode(F.arrays_zip("signatures", "ranks", "places")).alias("s"))
               .select("doc_id", "n", F.col("s.signatures").alias("signature"), F.col("s.ranks").alias("rank"),
                       F.col("s.places").alias("place")))
    # Signatures with the same holders stand for one; each holder keeps its best rank among them.
    held_by = ["holders", "first", "mark"]
    of_signature = Window.partitionBy("signature")
    alike = holders.select(
        "*", F.count("*").over(of_signature).alias("holders"), F.min("doc_id").over(of_signature).alias("first"),
        F.sum(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 40) - 1))).over(of_signature).alias("mark"))
    shared = cut_lineage(alike.where("holders > 1").groupBy(*held_by, "doc_id", "n")
                         .agg(F.min("rank").alias("rank"), F.min("place").alias("place"))
                         .select(F.xxhash64(*held_by).alias("signature"), "doc_id", "n", "rank", "place"))
    groups = _link(shared, profile.where("doc_id is not null").select("doc_id", "marks", "items"))

    named = leaders.join(groups, F.col("leader") == F.col("node"), "left").select(
        "set_1", "set_2", "n_shingles", F.coalesce("component", "leader").alias("component_id"))
    return profile.join(named, ["set_1", "set_2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of ``docs`` that lead their group of near copies, with their own columns.

    Rows with a null id have no group and all stay.  Of rows that repeat a
    leading document's id and text, one stays; other texts of its id stay too.
    """
    firsts = cut_lineage(near_copy_groups(docs, id_col, text_col).where("doc_id = component_id")
                         .groupBy(F.col("doc_id").alias(id_col)).agg(F.count("*").alias("times")))
    once = docs.join(firsts.where("times = 1"), id_col, "left_semi")
    repeated = docs.join(firsts.where("times > 1"), id_col, "left_semi").dropDuplicates([id_col, text_col])
    return once.unionByName(repeated).unionByName(docs.where(F.col(id_col).isNull()))
