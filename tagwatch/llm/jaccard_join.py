"""Exact n-gram Jaccard join by universe partition and the pigeonhole principle.

Two texts whose shingle sets reach the threshold differ in few shingles. Hashing all shingles
into one segment more than that number leaves at least one segment in which both sets agree, so
texts that share no segment signature cannot be linked. Size bands set the number of segments.
Where it costs less, half as many segments are indexed with their one-deletion neighbourhoods,
which still match when the segment differs in one shingle. Every candidate is verified exactly.

Only connectivity is needed for groups, so no bucket is expanded into pairs: its members are first
compared with a pivot, a few times over, and what stays unconnected is compared block by block on small sketches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.functions.joins import broadcast_if_small
from tagwatch.llm import common
from tagwatch.llm.components import connected

# Cells of the sketch that counts a set's shingles by hash. More cells rule out more pairs before their texts are read.
CELLS = 256
# Cost of one expected chance candidate, in index rows, and the share of a text that unrelated texts may have in common.
CANDIDATE_COST, SHARED_TEXT = 25.0, 0.5
# Members of a bucket that one task compares with as many others.
BLOCK = 512
BATCH_ROWS = 1_000
CACHED_WORDS = 500_000
# Ways in which buckets choose the member that the others are compared with first, and turns of doing so. A single
# pivot could be an outlier of a large group of near copies, and one for every bucket would pair each copy with many
# others. Every turn joins most of what the one before left apart; the rest is compared block by block.
PIVOTS, ROUNDS = 2, 3
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD)]


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX[2]
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer than n words has
    one shingle, its whole sequence; a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for j in range(n):
        out = _mix(out * MIX[0] + h[j:len(h) - n + 1 + j])
    return np.unique(out)


def _spare(needed: int, size: int, deletions: bool) -> int:
    """Segments to add to ``needed`` so that few sets of ``size`` have more segments that are empty, or
    that one deletion empties."""
    spare = 0
    while needed > 1 and spare < needed // 2:
        wide = size / (needed + spare)
        bare = (needed + spare) * math.exp(-wide) * (1 + wide * deletions)
        more = min(math.ceil(bare + 3 * math.sqrt(bare)), needed // 2)
        if more <= spare:
            break
        spare = more
    return spare


class Partition:
    """Signatures of shingle sets for a threshold in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = [1]
        self.plans: dict[int, tuple[int, int, bool]] = {}

    def band(self, size: int) -> int:
        while self.bounds[-1] <= size:
            self.bounds.append(self.bounds[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.bounds, size, side="right")) - 1

    def plan(self, level: int) -> tuple[int, int, bool]:
        """Segments, how many of them are spare, and whether with one-deletion neighbourhoods.

        Holds for pairs whose smaller set is in band ``level``.
        """
        if level not in self.plans:
            largest, size, q = self.bounds[level + 1] - 1, self.bounds[level], SHARED_TEXT
            apart = (largest + largest * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)
            whole, half = apart + 1, (apart + 2) // 2
            spare, spare_near = _spare(whole, size, False), _spare(half, size, True)
            m, m_near = whole + spare, half + spare_near
            plain = m + CANDIDATE_COST * m * q ** (size / m)
            wide = size / m_near
            near = m_near + size + CANDIDATE_COST * m_near * (q**wide + wide * (1 - q) * q ** max(wide - 1, 0))
            self.plans[level] = (m_near, spare_near, True) if near < plain and apart else (m, spare, False)
        return self.plans[level]

    def signatures(self, s: np.ndarray) -> np.ndarray:
        """Signatures of set ``s`` at the level of its own band and the one below; linked sets share at least one.

        Two sets also agree in segments that are empty in both, which says nothing. With ``spare``
        segments more than needed, linked sets agree in another segment too, unless they have more
        than ``spare`` empty ones in common; then they share one of the first ones, less ``spare``.
        """
        if not len(s):
            return np.zeros(0, np.uint64)
        own, out = self.band(len(s)), []
        for level in range(max(own - 1, 0), own + 1):
            m, spare, deletions = self.plan(level)
            at = (((s >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)).astype(np.int64)
            sums, counts = np.zeros(m, np.uint64), np.bincount(at, minlength=m)
            element = _mix(s + MIX[1])
            np.add.at(sums, at, element)
            label = np.arange(m, dtype=np.uint64) + np.uint64((level + 1) << 32)
            out.append(_mix(sums * MIX[0] + label)[counts > 0])
            if deletions:
                out.append(_mix((sums[at] - element) * MIX[0] + label[at])[counts[at] > 1])
            bare = label[counts <= deletions]
            out.append(_mix(bare[:max(len(bare) - spare, 0)]))
        return np.unique(np.concatenate(out))


def sketch(s: np.ndarray) -> bytes:
    """Shingles per hash cell, at most 255. The sum of differences never exceeds the sets' difference."""
    return np.minimum(np.bincount((s & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS), 255).astype(np.uint8).tobytes()


def _shingled(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[int | None]]]:
    """Batches of (id, text) with the texts' shingle sets and a hash of each set; an empty set has none."""
    hashes = WordHashes()
    for whole in batches:
        for at in range(0, whole.num_rows, BATCH_ROWS):
            b = whole.slice(at, BATCH_ROWS)
            sets = [shingles(t, n, hashes) for t in b.column(1).to_pylist()]
            yield b, sets, [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets]


def index(docs: DataFrame, n: int, id_col: str, text: str) -> DataFrame:
    """Per input row: its id, ``key`` (hash of the text), set size, ``node`` (hash of the set, equal for equal sets) and sketch."""
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, sets, nodes in _shingled(batches, n):
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(map(sketch, sets), pa.binary())], ["id", "key", "size", "node", "sketch"])

    return docs.select(F.col(id_col), F.col(text).cast("binary").alias("_text"), F.xxhash64(text).alias("_key")).mapInArrow(
        run, f"id {kind}, key long, size long, node long, sketch binary")


def signed(docs: DataFrame, n: int, percent: int, text: str) -> DataFrame:
    """``node`` and ``signature`` of every text's set. A task lists a set once, however many copies it reads.

    The texts are hashed again for this: that costs less than keeping all signatures on disk.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, seen = Partition(percent), set()
        for _, sets, nodes in _shingled(batches, n):
            if len(seen) > CACHED_WORDS:
                seen.clear()
            new = {node: s for node, s in zip(nodes, sets) if node is not None and node not in seen}
            seen.update(new)
            found = [partition.signatures(s) for s in new.values()]
            if found:
                owners = np.repeat(np.fromiter(new, np.int64, len(new)), list(map(len, found)))
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate(found).view(np.int64))], ["node", "signature"])

    return docs.select(F.lit(0), F.col(text).cast("binary").alias("_text")).mapInArrow(run, "node long, signature long")


def _possible(percent: int, size_a: np.ndarray, size_b: np.ndarray, sketch_a: np.ndarray, sketch_b: np.ndarray) -> np.ndarray:
    """Which pairs may reach the threshold, judging by sizes and sketches; never false for a true link."""
    apart = np.abs(sketch_a.astype(np.int16) - sketch_b.astype(np.int16)).sum(-1)
    fits = np.minimum(size_a, size_b) * 100 >= np.maximum(size_a, size_b) * percent
    return fits & (apart * (100 + percent) <= (size_a + size_b) * (100 - percent))


def _pairs_within(members: DataFrame, percent: int) -> DataFrame:
    """Possible links between members of a bucket that are in different groups, block against block.

    ``members`` has ``signature``, ``node``, ``size``, ``sketch`` and ``group``.
    """
    sizes = members.groupBy("signature").agg(F.count(F.lit(1)).alias("_n"), F.min("group").alias("_a"),
                                             F.max("group").alias("_b")).where("_a <> _b")
    blocks = (members.join(sizes.select("signature", "_n"), "signature")
              .withColumn("block", F.expr(f"pmod(xxhash64(node), CAST(ceil(_n / {BLOCK}) AS INT))"))
              .groupBy("signature", "block").agg(F.collect_list(F.struct("node", "size", "sketch", "group")).alias("m")))
    left = common.store(blocks, "join-blocks")
    right = left.select("signature", F.col("block").alias("other"), F.col("m").alias("w"))
    both = left.join(right, "signature").where("block <= other").select("m", "w")

    def columns(m: pa.StructArray) -> tuple[np.ndarray, ...]:
        marks = np.frombuffer(b"".join(m.field("sketch").to_pylist()), np.uint8).reshape(-1, CELLS)
        return (*(m.field(k).to_numpy(zero_copy_only=False) for k in ("node", "size", "group")), marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [np.zeros((0, 2), np.int64)]
            for i in range(b.num_rows):
                node, size, group, mark = columns(b.column(0)[i].values)
                node2, size2, group2, mark2 = columns(b.column(1)[i].values)
                for k in range(len(node)):
                    ok = (group2 != group[k]) & _possible(percent, size[k], size2, mark[k], mark2)
                    found.append(np.stack([np.full(ok.sum(), node[k]), node2[ok]], 1))
            pairs = np.unique(np.sort(np.concatenate(found), 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return both.mapInArrow(run, "a long, b long").distinct()


def verify(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach the threshold; ``texts`` has ``node`` and ``text`` (binary)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            ok = []
            for x, y in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                x, y = shingles(x, n, hashes), shingles(y, n, hashes)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield b.select([0, 1]).filter(pa.array(ok, pa.bool_()))

    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two rows are linked when ``100 * shared >= percent * united`` shingles; equal sets always are.
    Null, empty and blank texts are linked with nothing. Rows that repeat an id form one document:
    links of any of its texts count, and each row gets the smallest id its own text reaches.
    """
    sets = common.store(index(docs, n, id_col, text), "shingle-sets")
    # The row whose text stands for the set: that with the smallest id, and of several texts under it, one.
    least = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key", "size", "sketch")).alias("s")
    nodes = common.store(sets.where("node IS NOT NULL").groupBy("node").agg(least).select(
        "node", F.col("s.id").alias("first"), "s.key", "s.size", "s.sketch"), "join-nodes")
    # Dealt once: finding the shared signatures and keeping their rows read the same shuffle.
    rows = signed(docs, n, percent, text).repartition("signature")
    shared = rows.groupBy("signature").agg(F.min("node").alias("_least"), F.max("node").alias("_most")).where("_least <> _most")
    buckets = _distinct_buckets(common.store(rows.join(shared.select("signature"), "signature").distinct(), "join-buckets"))
    repeats = common.has_repeats(sets, "id", "key")

    # Only texts that share a signature with another can have partners; the sketches of the rest stay behind.
    met = common.store(nodes.join(buckets.select("node").distinct(), "node", "left_semi"), "join-met")
    group, members = None, buckets.withColumn("group", F.col("node"))
    for turn in range(ROUNDS):
        pairs = common.store(_by_sketch(_with_sketches(_stars(members, turn), met), percent), "join-pairs")
        found = common.store(verify(pairs, _texts_of(pairs, docs, met, id_col, text, repeats), n, percent), "join-links")
        if group is not None and found.isEmpty():
            break
        # The groups so far stand for all earlier links.
        group = connected(found if group is None else group.union(found))
        members = buckets.join(group, "node", "left").select("signature", "node", F.coalesce("root", "node").alias("group"))

    members = members.join(met.select("node", "size", "sketch"), "node")
    more = common.store(_pairs_within(members, percent), "join-more-pairs")
    last = common.store(verify(more, _texts_of(more, docs, met, id_col, text, repeats), n, percent), "join-more-links")
    root = group if last.isEmpty() else connected(group.union(last))
    named = nodes.join(root, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = named.join(smallest, "root").select("node", "component_id")
    return (sets.drop("sketch", "key").join(labels, "node", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def _distinct_buckets(buckets: DataFrame) -> DataFrame:
    """One bucket of those with the same members: near copies agree in many segments, and one of them says it all.

    Equal members are told by their number and two 64-bit digests, so no bucket is gathered in a row.
    """
    marks = buckets.groupBy("signature").agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("node")).alias("_x"),
                                             F.bit_xor(F.xxhash64("node", F.lit(1))).alias("_y"))
    chosen = marks.groupBy("_n", "_x", "_y").agg(F.min("signature").alias("signature")).select("signature")
    return common.store(buckets.join(chosen, "signature"), "join-distinct-buckets")


def _stars(members: DataFrame, turn: int) -> DataFrame:
    """Pairs of each bucket's members with its pivot, where both are in different groups.

    Buckets order their members in ``PIVOTS`` different ways, new ones in every turn.
    """
    way = F.xxhash64(F.pmod(F.xxhash64("signature"), F.lit(PIVOTS)), F.lit(turn))
    first = F.min(F.struct(F.col("node").bitwiseXOR(way).alias("place"), "group")).alias("p")
    pivots = members.groupBy("signature").agg(first).select(
        "signature", F.col("p.place").bitwiseXOR(way).alias("b"), F.col("p.group").alias("_pivot_group"))
    return members.join(pivots, "signature").where("group <> _pivot_group").select(F.col("node").alias("a"), "b").distinct()


def _with_sketches(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    a = nodes.select(F.col("node").alias("a"), "size", "sketch")
    b = nodes.select(F.col("node").alias("b"), F.col("size").alias("size2"), F.col("sketch").alias("sketch2"))
    return pairs.join(a, "a").join(b, "b")


def _by_sketch(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that their sketches do not rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size, size2 = (b.column(k).to_numpy() for k in ("size", "size2"))
            mark, mark2 = (np.frombuffer(b"".join(b.column(k).to_pylist()), np.uint8).reshape(-1, CELLS)
                           for k in ("sketch", "sketch2"))
            yield b.select(["a", "b"]).filter(pa.array(_possible(percent, size, size2, mark, mark2)))

    return pairs.select("a", "b", "size", "size2", "sketch", "sketch2").mapInArrow(run, "a long, b long")


def _texts_of(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, id_col: str, text: str, repeats: bool) -> DataFrame:
    """The text that stands for every node named in ``pairs``, found by its id and its hash: an id may have several texts.

    The few rows to look up are sent to the texts as long as their measured size allows, so that texts without a
    possible partner stay where they are. Only where rows repeat both (``repeats``) are the found texts dealt again.
    """
    wanted = common.store(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                          .join(nodes.select("node", "first", F.col("key").alias("_key")), "node"), "join-wanted")
    kind = dict(wanted.dtypes)["first"]
    wanted = broadcast_if_small(wanted, ["first"] if kind == "string" else [])
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).cast("binary").alias("text"), F.xxhash64(text).alias("key"))
    same = F.col("_id").eqNullSafe(F.col("first")) & (F.col("key") == F.col("_key"))
    found = rows.join(wanted, same).select("node", "text")
    return common.store(found.dropDuplicates(["node"]) if repeats else found, "join-texts")


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90 percent of their three-word shingles."""
    return groups(common.read(spark, folder, "documents"), n=3, percent=90)
