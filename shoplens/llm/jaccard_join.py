"""Exact n-gram Jaccard join in a metric space, and the groups of documents that it links."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import shards
from shoplens.llm.arrays import LOWER, Block, Rolling, find_words, mixed, ranges, text_blocks
from shoplens.llm.common import broadcast_up_to, components, read_documents, stored

# Documents without an id get a number above all ids, from their text.
NO_ID = (1 << 63) - (1 << 41)
# Documents of one region that a task compares with each other, half of them from each of two blocks.
REGION_BLOCK = 1000
# Below this similarity parts hold so few shingles that many unrelated texts agree in one.
SELECTIVE = 90
# Lists of so many ids at most are sent to every executor rather than shuffled with the texts.
LISTED_IDS = 500_000


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within a text, and each text's first.

    A text with fewer words than ``size`` has its whole word sequence as one shingle.
    """
    block = Block(block.first, block.last, LOWER[block.data], block.offsets)
    words = find_words(block)
    rolling, n = Rolling(words.hashes), np.diff(words.first)
    starts, text = ranges(words.first[:-1], words.first[:-1] + np.maximum(n - size, 0) - (n == 0))
    hashes = rolling.runs(starts, np.minimum(starts + size, words.first[1:][text]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values, modulo 2**64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def describe_sets(size: int):
    """Task: every text's number of shingles and a digest of its set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                found, first = shingle_sets(block, size)
                yield pa.RecordBatch.from_pydict({
                    "node": batch["node"].slice(block.first, block.last - block.first),
                    "n": np.diff(first).astype(np.int64),
                    "digest": totals(mixed(found), first).view(np.int64),
                    "check": totals(mixed(found ^ np.uint64(0x5DEECE66D)), first).view(np.int64)})
    return run


@cache
def shells(percent: int, most: int = 1 << 40) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower size limits of the shells around the empty set, and the parts that each cuts its sets into.

    Sets link when ``percent`` * union <= 100 * intersection, that is when their symmetric
    difference is at most (100 - percent) / (100 + percent) of the sum of their sizes.  A
    shell has more parts than any difference between linked sets whose smaller one lies
    in it, with some to spare for parts that stay empty.  Also returns that difference.
    """
    limits, differences, low = [], [], 1
    while low < most:
        high = max(low + 1, low * 4 // 3)
        largest = (high - 1) * 100 // percent
        limits.append(low)
        differences.append((100 - percent) * (high - 1 + largest) // (100 + percent))
        low = high
    differences = np.array(differences)
    return np.array(limits), np.where(differences, differences + differences // 20 + 2, 1), differences


def part_signatures(found: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Signatures of the parts of every set in order, the text of each, and whether the one before is missing.

    A set is also cut as those shells below do that hold sets it may link with: at 80 %
    the next one, near its edge; at 50 % up to three.  Linked sets agree in a part at least.
    Empty parts say nothing and are left out, unless a set has so few others
    that all of them may differ from a linked set's.
    """
    limits, parts, differences = shells(percent)
    size = np.diff(first)
    own = np.searchsorted(limits, size, "right") - 1
    text, shell = [np.flatnonzero(size > 0)], [own[size > 0]]
    for below in range(1, len(limits)):
        near = (own >= below) & (size * percent <= 100 * (limits[np.maximum(own - below + 1, 0)] - 1))
        if not near.any():
            break
        text.append(np.flatnonzero(near))
        shell.append(own[near] - below)
    text, shell = np.concatenate(text), np.concatenate(shell)
    text, shell = text[parts[shell] > 1], shell[parts[shell] > 1]   # one part: only equal sets link
    base = np.concatenate([[0], np.cumsum(parts[shell])])
    entry, which = ranges(first[text], first[text + 1] - 1)
    token = mixed(found[entry])
    place = base[which] + ((token >> np.uint64(33)) % parts[shell][which].astype(np.uint64)).astype(np.int64)
    sums = np.zeros(base[-1], np.uint64)
    np.add.at(sums, place, token)
    filled = np.bincount(place, minlength=len(sums)) > 0
    of = np.repeat(np.arange(len(text)), parts[shell])
    part = np.arange(len(sums)) - base[of]
    few = np.bincount(of, filled, len(text)) <= differences[shell]
    sent = filled | few[of]
    alone = (part == 0) | ~np.roll(sent, 1)
    marks = mixed(sums + mixed((shell[of] * (1 << 40) + part + 1).astype(np.uint64)))
    return marks[sent], text[of[sent]], alone[sent]


TOKENS = {"token": np.uint32, "mark": np.int32}
COUNTS = {"mark": np.int32, "shared": np.int64}


def pack_shingles(size: int):
    """Task: 32 bits of every shingle with the mark of its text, packed by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark, tokens, marks = np.asarray(batch["mark"]), [], []
            for block in text_blocks(batch["text"]):
                found, first = shingle_sets(block, size)
                tokens.append(found)
                marks.append(np.repeat(mark[block.first:block.last], np.diff(first)))
            if tokens:
                tokens = np.concatenate(tokens)
                yield shards.pack(tokens, {"token": tokens.astype(np.uint32), "mark": np.concatenate(marks)})
    return run


def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: by mark, how many of the shingles here also stand in another text."""
    rows = shards.unpack(batches, TOKENS)
    order = np.argsort(rows["token"])
    token, mark = rows["token"][order], rows["mark"][order]
    same, shared = token[1:] == token[:-1], np.zeros(len(token), bool)
    shared[1:] = same
    shared[:-1] |= same
    mark, n = np.unique(mark[shared], return_counts=True)
    yield shards.pack(mixed(mark.astype(np.uint64)), {"mark": mark, "shared": n.astype(np.int64)})


def sum_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: add up the counts of each mark."""
    rows = shards.unpack(batches, COUNTS)
    mark, at = np.unique(rows["mark"], return_inverse=True)
    yield pa.RecordBatch.from_pydict({"mark": mark, "shared": np.bincount(at, rows["shared"], len(mark)).astype(np.int64)})


def may_link(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` of all documents that share enough of their shingles with others to link with one.

    Linked sets have ``percent`` % of either in common, so a document with more shingles
    of its own links with nothing.  Shingles and ids are cut to 32 bits; those that
    meet by chance only add to the counts, so no document that links is left out.
    """
    packed = docs.select(F.hash("node").alias("mark"), "text").mapInArrow(pack_shingles(size), shards.schema(TOKENS))
    counts = shards.dealt(packed).mapInArrow(count_shared, shards.schema(COUNTS))
    counts = shards.dealt(counts).mapInArrow(sum_shared, "mark int, shared long")
    return sets.withColumn("mark", F.hash("node")).join(counts, "mark").filter(
        F.col("shared") * 100 >= F.col("n") * percent).select("node").distinct()


SIGNATURES = {"signature": np.uint64, "before": np.uint64, "node": np.int64}


def pack_signatures(size: int, percent: int):
    """Task: part signatures of all texts, each with the one before it, packed by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, marks, before, nodes = np.asarray(batch["node"]), [], [], []
            for block in text_blocks(batch["text"]):
                found, text, starts = part_signatures(*shingle_sets(block, size), percent)
                nodes.append(node[text + block.first])
                marks.append(found)
                before.append(np.where(starts, nodes[-1].view(np.uint64), np.roll(found, 1)))
            if marks:
                marks = np.concatenate(marks)
                yield shards.pack(marks, {"signature": marks, "before": np.concatenate(before),
                                          "node": np.concatenate(nodes)})
    return run


def link_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: join every document to the first one with the same signature.

    Two documents that also agree in the part before are joined there already, so
    near copies get a link for each stretch of equal parts, not for each part.
    """
    rows = shards.unpack(batches, SIGNATURES)
    order = np.lexsort((rows["node"], rows["signature"]))
    mark, before, node = (rows[name][order] for name in SIGNATURES)
    new = np.ones(len(mark), bool)
    new[1:] = mark[1:] != mark[:-1]
    head = np.maximum.accumulate(np.where(new, np.arange(len(mark)), 0))
    fresh = (node[head] != node) & (before[head] != before)
    pairs = np.unique(np.stack([node[head][fresh], node[fresh]], 1), axis=0)
    yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})


def pack_sets(size: int):
    """Task: the shingle set of every text as bytes, with the other columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                found, first = shingle_sets(block, size)
                part = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_pydict({
                    "node": part["node"], "region": part["region"], "block": part["block"], "blocks": part["blocks"],
                    "shingles": pa.array([found[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())})
    return run


def links(node: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what the exact Jaccard join of ``sets`` connects.

    The first set is the pivot.  All are ordered by their distance to it, and by
    the triangle inequality a set links only with those at most the threshold further
    out.  Within that window sets already connected need no comparison.
    """
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(token.max(initial=0) + 1, bool)

    def shared(x: np.ndarray, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        marks[x] = True
        found = np.add.reduceat(marks[tokens].astype(np.int64), starts)
        marks[x] = False
        return found

    first = np.concatenate([[0], np.cumsum(sizes)])
    common = shared(token[:sizes[0]], token, first[:-1])
    distance = 1 - common / (sizes + sizes[0] - common)
    order = np.argsort(distance, kind="stable")
    token = token[ranges(first[order], first[order + 1] - 1)[0]]
    node, sizes, distance = node[order], sizes[order], distance[order]
    first = np.concatenate([[0], np.cumsum(sizes)])
    reach = np.searchsorted(distance, distance + (100 - percent) / 100 + 1e-9, "right")
    group, out = np.arange(len(node)), []
    for x in range(len(node) - 1):
        near = np.flatnonzero(group[x + 1:reach[x]] != group[x]) + x + 1
        near = near[(sizes[near] * 100 >= percent * sizes[x]) & (sizes[x] * 100 >= percent * sizes[near])]
        if not len(near):
            continue
        entries, _ = ranges(first[near], first[near + 1] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
        common = shared(token[first[x]:first[x + 1]], token[entries], starts)
        for y in near[100 * common >= percent * (sizes[x] + sizes[near] - common)]:
            if group[y] != group[x]:
                out.append((int(node[x]), int(node[y])))
                group[group == group[y]] = group[x]
    return out


def join_region(percent: int):
    """Task: exact links among the documents of one region, or of two blocks of a large one."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        found = links(np.asarray(table["node"]), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return run


def link_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node, n_shingles, component`` for each row of ``docs (node, text)``.

    Unrelated texts all lie at Jaccard distance 1 from each other, so cells around
    sampled pivots would hold nearly everything.  Regions are therefore cut exactly:

    1. Sets are dealt into shells by size, their distance from the empty set, and those
       near an edge also into the shell below.  Each shell cuts its sets into more
       parts than linked sets can differ in, so linked sets agree in one part.
    2. Documents that agree in a part form a region.  Of equal sets only the first takes part.  Where parts are
       small, documents with too many shingles of their own are left out before.
    3. In a region the first document is the pivot, and the triangle
       inequality limits the exact comparisons.  Large regions are joined block by block.

    Every link between different sets is found or lies within a group already connected.
    """
    sets = stored(docs.mapInArrow(describe_sets(size), "node long, n long, digest long, check long"), "shingle-sets")
    full = sets.filter("n > 0")
    equal = full.groupBy("n", "digest", "check").agg(F.min("node").alias("first"))
    copies = stored(full.join(equal, ["n", "digest", "check"]).filter("node <> first")
                    .select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(), "equal-sets")

    likely = docs.join(broadcast_up_to(copies.select(F.col("b").alias("node")), LISTED_IDS), "node", "left_anti")
    if percent < SELECTIVE:
        nodes = stored(may_link(likely, full, size, percent), "may-link")
        likely = likely.join(broadcast_up_to(nodes, LISTED_IDS), "node", "left_semi")
    packed = likely.mapInArrow(pack_signatures(size, percent), shards.schema(SIGNATURES))
    near = shards.dealt(packed).mapInArrow(link_to_first, "a long, b long")
    regions = components(near, "regions").withColumnRenamed("id", "node")
    sizes = regions.groupBy("component").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / (REGION_BLOCK // 2)).cast("int")
    regions = stored(regions.join(sizes, "component").select(
        "node", F.col("component").alias("region"), F.when(F.col("n") > REGION_BLOCK, blocks).otherwise(1).alias("blocks"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "region-members")

    members = (docs.join(regions.hint("shuffle_hash"), "node")
               .mapInArrow(pack_sets(size), "node long, region long, block int, blocks int, shingles binary")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("node", "region", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"), "shingles"))
    found = members.groupBy("region", "low", "high").applyInArrow(join_region(percent), "a long, b long")
    grouped = components(copies.union(found), "links").withColumnRenamed("id", "node")
    return sets.join(grouped, "node", "left").select(
        "node", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component"))


def with_nodes(docs: DataFrame) -> DataFrame:
    """``node, text``: the id, or for a null id a number made from the text."""
    made = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) + NO_ID
    return docs.select(F.coalesce("doc_id", made).alias("node"), F.coalesce("text", F.lit("")).alias("text"))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by Jaccard similarity of their word shingles.

    Two documents link when at least ``percent`` % of their distinct ``size``-word
    shingles, lower-cased from A to Z, are shared.  Texts without words (null, empty, white space)
    link with nothing; rows that share an id count as linked.  Returns ``doc_id,
    n_shingles, component_id``, the smallest id reachable (null where only documents without id are).
    """
    real = lambda c: F.when(F.col(c) < NO_ID, F.col(c))
    return link_groups(with_nodes(docs), size, percent).select(
        real("node").alias("doc_id"), "n_shingles", real("component").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near copies; all columns."""
    nodes = with_nodes(docs)
    kept = link_groups(nodes, size, percent).filter("node = component").select("node").distinct()
    made = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) + NO_ID
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce("doc_id", made).alias("node"))
    one = Window.partitionBy("node").orderBy(F.lit(0))
    return packed.join(kept, "node").withColumn("nth", F.row_number().over(one)).filter("nth = 1").select("doc.*")


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with its number of three-word shingles and its group at 90 % similarity."""
    return near_copies(read_documents(spark, folder), 3, 90)
