"""Find licence notices in documents by letting word sequences vote for diagonals."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.arrays import LOWER, TERM_BYTES, Block, Rolling, find_words, text_blocks
from shoplens.llm.common import read_documents, stored

# Short phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening words of the usual notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0-or-later": "under the terms of the GNU General Public License as published by the Free Software "
                        "Foundation; either version 2 of the License, or (at your option) any later version",
    "GPL-3.0-or-later": "under the terms of the GNU General Public License as published by the Free Software "
                        "Foundation, either version 3 of the License, or (at your option) any later version",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
# Words that tell one licence from another with nearly the same notice.
DECIDING = ["nc", "sa", "nd", "lesser", "library", "affero", "later", *map(str, range(100))]
# Words of a vote; diagonals this close are one; share of a notice's words that a span must hold.
GRAM, NEAR, LEAST_COVERED = 3, 4, 0.8


def terms(block: Block):
    """Lower-case words of letters, digits and non-ASCII signs."""
    return find_words(Block(block.first, block.last, LOWER[block.data], block.offsets), TERM_BYTES)


def term_hashes(text: str) -> np.ndarray:
    return next(terms(b) for b in text_blocks(pa.array([text]))).hashes


def scan_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: count words and phrases of every text."""
    phrases = [(term_hashes(p), label) for p, label in PHRASES.items()]
    for batch in batches:
        for block in text_blocks(batch["text"]):
            words, size = terms(block), block.last - block.first
            text = np.searchsorted(words.first, np.arange(len(words.starts)), "right") - 1
            places, labels = [], [set() for _ in range(size)]
            for phrase, label in phrases:
                at = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
                for k in range(1, len(phrase)):
                    at = at[(words.hashes[at + k] == phrase[k]) & (text[at + k] == text[at])]
                places.append(at)
                for t in np.unique(text[at]):
                    labels[t].add(label)
            places = np.sort(np.concatenate(places))
            bounds = np.searchsorted(places, words.first)
            has = np.diff(bounds) > 0
            first, last = np.full(size, -1), np.full(size, -1)
            first[has] = places[bounds[:-1][has]] - words.first[:-1][has]
            last[has] = places[bounds[1:][has] - 1] - words.first[:-1][has]
            part = batch.slice(block.first, size)
            yield pa.RecordBatch.from_pydict({
                "row": part["row"], "doc_id": part["doc_id"], "n_words": np.diff(words.first), "n_base": np.diff(bounds),
                "first_word": pa.array(first, mask=~has), "last_word": pa.array(last, mask=~has),
                "base": pa.array([sorted(x) for x in labels], pa.list_(pa.string()))})


def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: hashes of all runs of ``GRAM`` words of every text."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            words = terms(block)
            grams = Rolling(words.hashes).windows(GRAM).view(np.int64)
            ends = np.minimum(np.maximum(words.first[1:] - GRAM + 1, words.first[:-1]), len(grams))
            starts = np.minimum(words.first[:-1], ends)
            inside = np.zeros(len(grams) + 1, np.int64)
            np.add.at(inside, starts, 1)
            np.add.at(inside, ends, -1)
            yield pa.RecordBatch.from_pydict({
                "row": batch["row"].slice(block.first, block.last - block.first),
                "grams": pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(ends - starts)]), pa.int32()),
                    pa.array(grams[np.cumsum(inside)[:-1] > 0]))})


def notice_grams(spark: SparkSession) -> DataFrame:
    """Every place of every notice by the hash of the ``GRAM`` words that start there."""
    rows = [(int(g), label, place, len(hashes)) for label, text in NOTICES.items() for hashes in [term_hashes(text)]
            for place, g in enumerate(Rolling(hashes).windows(GRAM).view(np.int64))]
    return spark.createDataFrame(rows, "gram long, notice string, place int, notice_words int")


def list_deciding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the ``DECIDING`` words of every text that has any, and their places."""
    hashes = term_hashes(" ".join(DECIDING))
    order = np.argsort(hashes)
    names = pa.array(DECIDING)
    for batch in batches:
        for block in text_blocks(batch["text"]):
            words = terms(block)
            at = np.flatnonzero(np.isin(words.hashes, hashes))
            which = order[np.searchsorted(hashes[order], words.hashes[at])]
            bounds = np.searchsorted(at, words.first)
            places = at - np.repeat(words.first[:-1], np.diff(bounds))
            found = pa.StructArray.from_arrays([pa.array(places, pa.int32()), names.take(pa.array(which))], ["at", "word"])
            out = pa.RecordBatch.from_pydict({
                "row": batch["row"].slice(block.first, block.last - block.first),
                "deciding": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)})
            yield out.filter(pa.array(np.diff(bounds) > 0))


def deciding_words_agree(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """``spans`` whose text has the notice's deciding words in order and no others among them.

    The text is read from ``begin`` to ``end``, where the whole notice would stand, and a
    few words on for deciding words that others have pushed back.
    """
    wanted = F.create_map(*[x for label, text in NOTICES.items() for x in (F.lit(label), F.array(*[
        F.lit(w) for w in re.findall("[0-9a-z]+", text.lower()) if w in DECIDING]).cast("array<string>"))])[F.col("notice")]
    words = texts.mapInArrow(list_deciding, "row long, deciding array<struct<at int, word string>>").distinct()

    def read(last):
        inside = F.filter("deciding", lambda w: (w["at"] >= F.col("begin")) & (w["at"] <= last))
        return F.coalesce(F.transform(inside, lambda w: w["word"]), F.array().cast("array<string>"))

    found = spans.join(words, "row", "left").withColumn("wanted", wanted).withColumn(
        "inside", read(F.col("end"))).withColumn("near", read(F.col("end") + NEAR))
    return found.filter((F.size("wanted") == 0) | (
        (F.col("inside") == F.slice("wanted", F.lit(1), F.size("inside")))
        & (F.slice("near", F.lit(1), F.size("wanted")) == F.col("wanted"))))


def notice_spans(texts: DataFrame) -> DataFrame:
    """``row, notice, first, last, covered``: the spans of ``texts (row, text)`` that hold a notice.

    Each word sequence that a text shares with a notice votes for the diagonal
    "place in the text minus place in the notice".  Votes are summed by diagonal before
    they are shuffled; neighbouring diagonals, shifted by a word put in or left out, are merged;
    and a span counts if its votes cover enough of the notice's words exactly and
    the words that decide the licence are the notice's own.
    """
    grams = texts.mapInArrow(list_grams, "row long, grams array<long>").select("row", F.posexplode("grams").alias("at", "gram"))
    votes = (grams.join(F.broadcast(notice_grams(texts.sparkSession)), "gram")       # a fixed list of notices
             .groupBy("row", "notice", "notice_words", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places")))
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    fresh = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > NEAR).cast("int"), F.lit(0))
    merged = votes.withColumn("fresh", fresh).withColumn("span", F.sum("fresh").over(order)).groupBy(
        "row", "notice", "notice_words", "span").agg(
        F.min(F.struct("first", "diagonal"))["diagonal"].alias("begin"),
        (F.max(F.struct("last", "diagonal"))["diagonal"] + F.col("notice_words") - 1).alias("end"),
        F.min("first").alias("first"), (F.max("last") + GRAM - 1).alias("last"), F.flatten(F.collect_list("places")).alias("places"))
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1))))
    spans = merged.withColumn("covered", F.size(words) / F.col("notice_words")).filter(F.col("covered") >= LEAST_COVERED)
    return deciding_words_agree(spans, texts).select("row", "notice", "first", "last", "covered")


def scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``docs (doc_id, text)``; null texts are empty.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, notices``.
    ``score`` is the share of words covered in the best notice, at least a half where a phrase stands.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = texts.mapInArrow(scan_phrases, "row long, doc_id long, n_words long, n_base long, "
                            "first_word long, last_word long, base array<string>")
    notices = stored(notice_spans(texts.select("row", "text")), "notices")
    notices = notices.groupBy("row").agg(F.max("covered").alias("best"), F.collect_set("notice").alias("names"),
                                         F.collect_set(F.struct("notice", "first", "last")).alias("notices"))
    none = F.array().cast("array<string>")
    return base.join(notices, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("base", F.coalesce("names", none))), ",").alias("labels"),
        F.greatest(F.coalesce("best", F.lit(0.0)), F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).alias("score"), "notices")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document of the corpus."""
    return scan(read_documents(spark, folder))
