"""Group the spelling variants of a corpus's words by walking a trie with one edit to spare.

The frequent words form a trie.  Its nodes lie in one distributed table, each with its labelled edges; paths
without a branch are one edge, so a node has at most one edge for each letter and very long words take few
steps.  A frontier of states ``(word, position, node, edits)`` starts with every word at the root
and is joined with the nodes level by level.  States that end at a word after exactly one
inserted, deleted or replaced letter are its neighbours.

Two such words share the first half of either or the last half.  So every word is also read backwards, in a trie of its own, and
an edit is only tried in the second half of a reading, where few branches are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import stored

LEAST_LETTERS, LEAST_USES = 6, 5
# A word follows its commonest neighbour if that is so many times as common.
TIMES = 5
# Where words and words read backwards start.
ROOT, BACK = 0, 1 << 40
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(texts: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """One row for each word of ``text`` of at least ``least`` letters, capitals A to Z made small."""
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return (texts.select(*[c for c in texts.columns if c not in ("text", "word")], F.explode(found).alias("word"))
            .withColumn("word", F.when(F.octet_length("word") == F.length("word"), F.lower("word"))
                        .otherwise(F.translate("word", CAPITALS, SMALL))))     # slower, but leaves other capitals alone


def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the trie nodes that words pass, each named by a hash of the letters before it."""
    names, rows = ["own", "node", "depth", "letter"], []
    for batch in batches:
        for own, word in zip(batch["own"].to_pylist(), batch["word"].to_pylist()):
            node = ROOT if own >= 0 else BACK
            for depth, letter in enumerate(word, 1):
                node = (node ^ ord(letter)) * 0x9E3779B97F4A7C15 + depth & 0xFFFFFFFFFFFFFFFF
                node ^= node >> 31
                rows.append((own, node - (1 << 63), depth, word[depth:depth + 1]))
                if len(rows) == 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                    rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes with their edges, and the node of every word, from ``words (own, word)``."""
    passed = stored(words.mapInArrow(prefixes, "own bigint, node bigint, depth bigint, letter string"), "prefixes")
    branches = passed.groupBy(F.col("node").alias("at")).agg(F.min("letter").alias("a"), F.max("letter").alias("b")).filter(
        "a = '' or a <> b").select("at", (F.col("a") == "").alias("ends"))
    steps = (passed.join(branches, F.col("node") == F.col("at")).groupBy("own")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "node", "ends"))).alias("steps")))
    # Each step of a word is an edge from the node before it.
    edges = steps.join(words, "own").select("word", F.explode(F.expr(f"""
        transform(steps, (s, i) -> struct(if(i = 0, if(own < 0, {BACK}L, {ROOT}L), get(steps, i - 1).node) as node, s.node as child, s.ends as ends,
            int(if(i = 0, 0, get(steps, i - 1).depth)) as start, int(s.depth) as stop))""")).alias("e")).select(
        "e.node", "e.child", "e.ends", F.expr("substring(word, e.start + 1, e.stop - e.start)").alias("label")).distinct()
    edges = stored(edges, "edges")
    ahead = edges.groupBy(F.col("node").alias("of")).agg(F.array_join(F.collect_set(F.left("label", F.lit(1))), "").alias("next"))
    nodes = (edges.join(ahead, F.col("child") == F.col("of"), "left")
             .groupBy("node").agg(F.collect_list(F.struct("label", "child", "ends", F.coalesce("next", F.lit("")).alias("next")))
                                  .alias("edges"))
             .withColumn("letters", F.expr("array_join(transform(edges, e -> left(e.label, 1)), '')")))
    homes = passed.filter("letter = ''").select("own", "node")
    return stored(nodes, "nodes"), homes


# Edges that reach into the second half of a word, where its edit may be.
LATE = "position + length(e.label) > length(word) div 2"
# The edges a state can take: the one that goes on with the word's next letter, and others while the edit can be made.
EDGES = f"""
concat(array(get(edges, instr(letters, substring(word, position + 1, 1)) - 1)),
       if(edits = 0, filter(edges, e -> {LATE} and left(e.label, 1) <> substring(word, position + 1, 1)), array()))
"""
# A state's next states over one edge.  As long as a word agrees with the labels it has no edit yet; the first
# letter that differs is where the edit must be, so each neighbour is reached by few ways.
STEP = f"""
case when startswith(rest, e.label) then array(named_struct('position', position + length(e.label), 'edits', edits))
     when edits = 0 and {LATE} then transform(
       filter(array(-1, 0, 1), more -> length(rest) >= length(e.label) + more
              and if(length(e.label) = 1, more < 1 or substring(rest, 2, 1) = e.label,
                     levenshtein(left(rest, length(e.label) + more), e.label, 1) = 1)),
       more -> named_struct('position', position + length(e.label) + more, 'edits', 1)) end
"""


def neighbours(words: DataFrame) -> DataFrame:
    """``own, near``: the words of ``words (own, word)`` that differ by exactly one letter."""
    both = words.select("own", "word").union(words.select(-1 - F.col("own"), F.reverse("word")))
    nodes, homes = trie(both)
    root = F.when(F.col("own") < 0, F.lit(BACK)).otherwise(F.lit(ROOT)).cast("bigint")
    states = both.select("own", "word", F.lit(0).alias("position"), root.alias("node"), F.lit(0).alias("edits"))
    found, level = [], F.broadcast(nodes.filter(F.col("node").isin(ROOT, BACK)))     # two rows, at most an edge for each letter
    while True:
        over = states.join(level, "node").select(
            "own", "word", "position", "edits", F.expr("substring(word, position + 1)").alias("rest"), F.explode(F.expr(EDGES)).alias("e"))
        moved = over.select("own", "word", "e", F.explode(F.expr(STEP)).alias("s")).select(
            "own", "word", "s.position", F.col("e.child").alias("node"), "s.edits",
            F.expr("e.ends and length(word) - s.position = 1 - s.edits").alias("near"),
            F.expr("e.next <> '' and (s.edits = 0 or (s.position < length(word) "
                   "and contains(e.next, substring(word, s.position + 1, 1))))").alias("goes_on"))
        moved = stored(moved.filter("near or goes_on"), "frontier")
        found.append(moved.filter("near").select("own", "node"))
        states, level = moved.filter("goes_on").drop("near", "goes_on"), nodes
        if states.isEmpty():
            break
    ends = found[0]
    for more in found[1:]:
        ends = ends.unionByName(more)
    pairs = ends.join(homes.withColumnRenamed("own", "near"), "node")
    return pairs.select(*[F.when(F.col(c) < 0, -1 - F.col(c)).otherwise(F.col(c)).alias(c) for c in ("own", "near")]).distinct()


def variant_groups(words: DataFrame, least_uses: int = LEAST_USES, times: int = TIMES) -> DataFrame:
    """The words used at least ``least_uses`` times, each with the commoner form that it is a variant of.

    ``words`` has a row for each use of a ``word``.  Words are near if one inserted, deleted or replaced
    letter makes them equal.  ``form`` is the near word with most uses (ties: the first in code-point order)
    if it has at least ``times`` as many, else null; ``root`` is where following the forms ends.  Returns
    ``word, form, root, n, n_near, form_n``.  Null and empty words are left out, very long ones are treated
    alike; an empty table gives an empty result, and other columns are ignored.
    """
    counts = stored(words.filter("word <> ''").groupBy("word").agg(F.count("*").alias("n")).filter(
        F.col("n") >= least_uses).withColumn("own", F.monotonically_increasing_id()), "words")
    near = neighbours(counts.select("own", "word"))
    other = counts.select(F.col("own").alias("near"), F.struct((-F.col("n")).alias("minus"), "word").alias("other"))
    best = near.join(other, "near").groupBy("own").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    joined = counts.join(best, "own", "left")
    follows = -F.col("best.minus") >= times * F.col("n")
    formed = stored(joined.select("word", F.when(follows, F.col("best.word")).alias("form"), "n",
                                  F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                  F.when(follows, -F.col("best.minus")).alias("form_n")), "forms")
    # Every round doubles the way that has been followed; uses grow by `times` with each form, so ways are short.
    ways = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(ways.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "ways")
        ways = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return formed.join(ways, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
