"""Find toxic documents and the sentences that make them so, learning from document labels alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.arrays import LOWER, TERM_BYTES, Block, Rolling, byte_values, find_words, text_blocks
from shoplens.llm.common import hashed_sample, held_out, read_documents, stored

# Word beginnings that are features besides the word itself, in bytes, and slots of the weight table.
PREFIXES, SLOTS = (4, 5, 6), 1 << 18
# Labelled rows of each class that reach the driver, at most.
SAMPLE_ROWS = 2000
# A feature counts if toxic texts hold it this many times, and so many standard deviations more often than by chance.
LEAST_TEXTS, LEAST_DEVIATIONS = 3, 4.0
EPOCHS, BATCH, RATE = 12, 128, 0.5
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


def sentences(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of every word, the first word of each sentence, and its text and first byte.

    A sentence ends with a full stop, exclamation or question mark, line break, or the text.
    """
    block = Block(block.first, block.last, LOWER[block.data], block.offsets)
    words, rolling = find_words(block, TERM_BYTES), Rolling(byte_values(block.data))
    features = [words.hashes, *(rolling.runs(words.starts, np.minimum(words.starts + k, words.ends)) for k in PREFIXES)]
    features = np.stack([(f >> np.uint64(20)) % np.uint64(SLOTS) for f in features], 1).astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(SENTENCE_END[block.data])])
    text = np.searchsorted(words.first, np.arange(len(words.starts)), "right") - 1
    place = ends[words.starts] if len(words.starts) else text
    new = np.ones(len(text), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return features, first, text[first], words.starts[first] - block.offsets[text[first]]


def sentence_odds(weights: np.ndarray, bias: float, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log odds of each sentence: the sum of its words' weights."""
    return np.add.reduceat(weights[features].sum(1, dtype=float), first) + bias if len(first) else np.zeros(0)


def any_of(odds: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Noisy-or: the probability that a sentence of the text is toxic, given each one's log odds."""
    return -np.expm1(-np.bincount(text, np.logaddexp(0, odds), texts))


def train(texts: list[str], toxic: list[int], seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit word weights so that the noisy-or over its sentences gives each document's label."""
    rng, parts, truth = np.random.default_rng(seed), [], np.array(toxic, float)
    if not truth.any():
        return np.zeros(SLOTS, np.float32), -50.0      # nothing is known to be toxic
    for block in text_blocks(pa.array(texts, pa.string()), 1 << 18):
        features, first, text, _ = sentences(block)
        bounds = np.searchsorted(text, np.arange(block.last - block.first + 1))
        word = np.append(first, len(features))
        parts += [(features[word[a]:word[b]], first[a:b] - word[a]) for a, b in zip(bounds, bounds[1:])]
    seen = np.zeros((2, SLOTS))
    for (features, _), label in zip(parts, toxic):
        seen[int(label), np.unique(features)] += 1
    chance = seen.sum(0) * truth.mean()
    usable = (seen[1] >= LEAST_TEXTS) & (seen[1] - chance > LEAST_DEVIATIONS * np.sqrt(chance * (1 - truth.mean())))
    weights, slopes, bias, bias_slope = np.zeros(SLOTS), np.full(SLOTS, 1e-6), -6.0, 1e-6
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(parts)), max(1, len(parts) // BATCH)):
            rows = [r for r in rows if len(parts[r][0])]
            if not rows:
                continue
            features = np.concatenate([parts[r][0] for r in rows])
            shift = np.cumsum([0] + [len(parts[r][0]) for r in rows])
            first = np.concatenate([parts[r][1] + s for r, s in zip(rows, shift)])
            text = np.repeat(np.arange(len(rows)), [len(parts[r][1]) for r in rows])
            odds = sentence_odds(weights, bias, features, first)
            whole = np.clip(any_of(odds, text, len(rows)), 1e-9, 1)
            error = np.where(truth[rows] == 1, -(1 - whole) / whole, 1.0)[text] * np.exp(-np.logaddexp(0, -odds))
            slope = np.bincount(features.ravel(), np.repeat(np.repeat(error, np.diff(np.append(first, len(features)))),
                                                            features.shape[1]), SLOTS) * usable
            slopes += slope ** 2
            weights -= RATE * slope / np.sqrt(slopes)
            bias_slope += error.sum() ** 2
            bias -= RATE * error.sum() / np.sqrt(bias_slope)
    return weights.astype(np.float32), float(bias)


def score_texts(weights: np.ndarray, bias: float):
    """Task: score every whole text and list its offending sentences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                features, first, text, start = sentences(block)
                size = block.last - block.first
                odds = sentence_odds(weights, bias, features, first)
                score = np.clip(any_of(odds, text, size), 0, 1)
                worst = odds > 0
                part = batch.slice(block.first, size)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "held_out": part["held_out"], "score": score,
                    "predicted": (score >= 0.5).astype(np.int32),
                    "sentences": pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(text[worst], np.arange(size + 1)), pa.int32()),
                        pa.StructArray.from_arrays([pa.array(start[worst]), pa.array(1 / (1 + np.exp(-odds[worst])))],
                                                   ["start", "score"]))})
    return run


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs (doc_id, text)`` after learning from ``labels (doc_id, toxic)``.

    Only documents have labels; that of a document is taken as "some sentence is toxic", so training
    also finds which.  It uses a bounded sample of the labelled rows that ``held_out`` leaves; a score sees
    only the text.  Null and empty texts have no sentence and score 0; without labels so does all.

    Returns ``doc_id, held_out, score, predicted, sentences``: the offending ones with
    their first byte in the text and their own score.
    """
    labelled = labels.filter("toxic in (0, 1)").filter(~held_out()).select("doc_id", "toxic")
    known = stored(labelled.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled")
    chosen = hashed_sample(known, "toxic", SAMPLE_ROWS)
    sample = (docs.select("doc_id", "text").filter("text is not null")
              .join(F.broadcast(chosen), "doc_id").orderBy("toxic", "nth").select("text", "toxic").collect())
    weights, bias = train([r["text"] for r in sample], [r["toxic"] for r in sample])
    texts = docs.select("doc_id", held_out().alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score_texts(weights, bias), "doc_id long, held_out boolean, score double, predicted int, "
                            "sentences array<struct<start: long, score: double>>")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document of the corpus."""
    return rate(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
