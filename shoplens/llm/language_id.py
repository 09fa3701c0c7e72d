"""Language identification with a byte convolutional network trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import LOWER, Block, ranges, text_blocks
from shoplens.llm.common import hashed_sample, held_out, read_documents

# Bytes of a window, widths of the filters in bytes, and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 12
# Training rows of each language, and windows taken from each: the bound of what reaches the driver.
SAMPLE_ROWS, SAMPLE_WINDOWS = 1000, 2
EPOCHS, BATCH, RATE = 6, 64, 0.01
# Windows whose filter responses are in memory together.
AT_ONCE = 2048
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Filters over neighbouring bytes, their maximum in a window, and a softmax over languages."""

    languages: list[str]
    filters: list[np.ndarray]      # by width: (place, byte, filter)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Response of each width's filters at every place of ``windows``."""
        for table in self.filters:
            width = len(table)
            places = windows.shape[1] - width + 1
            found = table[0][windows[:, :places]]
            for k in range(1, width):
                found += table[k][windows[:, k:places + k]]
            yield found

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probability of every language for each window; however many there are, a bounded number is held at once."""
        parts = [windows[k:k + AT_ONCE] for k in range(0, max(1, len(windows)), AT_ONCE)]
        peaks = np.concatenate([np.concatenate([r.max(1) for r in self.responses(part)], 1) for part in parts])
        return softmax(np.maximum(peaks + self.bias, 0) @ self.weights + self.offset)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def fixed_windows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover every text whole, and the text of each.

    The last window of a text ends with it; texts shorter than a window are filled up with zeros.
    """
    sizes = np.diff(block.offsets)
    count = -(-sizes // WINDOW)
    nth, text = ranges(np.zeros(len(sizes), np.int64), count - 1)
    start = block.offsets[text] + np.maximum(0, np.minimum(nth * WINDOW, sizes[text] - WINDOW))
    data = np.append(LOWER[block.data], np.zeros(WINDOW, np.uint8))
    places = start[:, None] + np.arange(WINDOW)
    return np.where(places < block.offsets[text + 1][:, None], data[places], 0), text


def train(texts: list[str], labels: list[str], seed: int = 1) -> ByteNetwork:
    """Fit the network by gradient steps (Adam) on windows of labelled texts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, truth = [], []
    for block in text_blocks(pa.array(texts, pa.string())):
        found, text = fixed_windows(block)
        windows.append(found)
        truth.append(np.searchsorted(languages, labels)[block.first:][text])
    windows = np.concatenate(windows) if windows else np.zeros((0, WINDOW), np.uint8)
    truth = np.concatenate(truth) if truth else np.zeros(0, int)
    n = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, [rng.normal(0, 0.2, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.zeros(n, np.float32), rng.normal(0, 0.3, (n, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.bias, net.weights, net.offset]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // BATCH)) if len(order) else []:
            x, places, peaks = windows[rows], [], []
            for found in net.responses(x):
                places.append(found.argmax(1))
                peaks.append(np.take_along_axis(found, places[-1][:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(peaks, 1) + net.bias, 0)
            error = softmax(hidden @ net.weights + net.offset)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            slopes = []
            for k, table in enumerate(net.filters):
                slope, own = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(table)):
                    byte = np.take_along_axis(x, places[k] + j, 1)
                    np.add.at(slope[j], (byte, np.arange(FILTERS)[None]), own)
                slopes.append(slope)
            slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for w, g, a, b in zip(weights, slopes, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= RATE * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return net


def training_sample(docs: DataFrame) -> DataFrame:
    """``text, lang``: short excerpts of at most ``SAMPLE_ROWS`` labelled rows of each language."""
    span = F.greatest(F.lit(1), F.length("text") - WINDOW)
    excerpts = F.array(*[F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit(k)), span) + 1).cast("int"), F.lit(WINDOW))
                         for k in range(SAMPLE_WINDOWS)])
    labelled = docs.filter(~held_out() & F.col("lang").isNotNull()).select(
        "doc_id", "lang", excerpts.alias("excerpts"), F.col("text").rlike(r"\p{L}").alias("lettered"))
    return (hashed_sample(labelled, "lang", SAMPLE_ROWS).filter("lettered")
            .orderBy("lang", "nth").select(F.explode("excerpts").alias("text"), "lang"))


def label_texts(net: ByteNetwork):
    """Task: average the window probabilities of every whole text and name the likeliest language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [k for k, name in enumerate(batch.schema.names) if name not in ("text", "lettered")]
            for block in text_blocks(batch["text"], 1 << 18):
                windows, text = fixed_windows(block)
                n = block.last - block.first
                sums = np.zeros((n, len(net.languages)))
                if len(windows) and net.languages:
                    np.add.at(sums, text, net.predict(windows))
                sums /= np.maximum(np.bincount(text, minlength=n), 1)[:, None]
                known = np.asarray(batch["lettered"].slice(block.first, n)) & bool(net.languages)
                best = sums.argmax(1) if net.languages else np.zeros(n, int)
                names = np.array([*net.languages, UNKNOWN], object)[np.where(known, best, len(net.languages))]
                score = np.where(known, sums.max(1, initial=0), 0.0)
                part = batch.slice(block.first, n)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in rest), pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))],
                    [*(batch.schema.names[k] for k in rest), "lang_pred", "score"])
    return run


def identify(docs: DataFrame) -> DataFrame:
    """Name the language of every text of ``docs (doc_id, text, lang)``.

    The network learns from excerpts of a bounded sample of the labelled rows that
    ``held_out`` leaves; a prediction sees nothing but the text.  Texts that are null or
    without a letter, and all texts when no row is labelled, are ``und`` with score 0.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    sample = training_sample(docs).collect()
    net = train([r["text"] for r in sample], [r["lang"] for r in sample])
    texts = docs.select("doc_id", held_out().alias("held_out"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return texts.mapInArrow(label_texts(net), "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without texts that have no language, and with ``lang`` filled in where it was null."""
    sample = training_sample(docs).collect()
    net = train([r["text"] for r in sample], [r["lang"] for r in sample])
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    texts = docs.select(F.struct(*docs.columns).alias("doc"), "text").filter(F.col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("lettered", F.lit(True))
    found = texts.mapInArrow(label_texts(net), f"doc struct<{own.replace('` ', '`: ')}>, lang_pred string, score double")
    return found.withColumn("doc", F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))).select("doc.*")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of the corpus."""
    return identify(read_documents(spark, folder))
