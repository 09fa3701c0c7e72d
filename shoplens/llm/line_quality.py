"""Text quality rules, with boilerplate lines found by how many documents of a host carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import LINE_WITH_WORD, WORD, WORD_GAP, read_documents, stored

LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 10, 20, 5
# A line found in this share of a host's distinct texts, and in so many at least, is boilerplate; a
# document that keeps less than LEAST_LEFT of its words without such lines is depleted.
COMMON_SHARE, LEAST_TEXTS, LEAST_LEFT = 0.05, 10, 0.20
SYMBOLS = r"[#*$%&|<>]"


def window_hashes(words: str) -> Column:
    """Hashes of all windows of ``WINDOW`` consecutive words, in order."""
    def window(start: Column) -> Column:
        return F.xxhash64(*[F.get(words, start + k) for k in range(WINDOW)])

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    return F.when(F.size(words) >= WINDOW, F.transform(starts, window)).otherwise(
        F.array().cast("array<bigint>"))


def repeated_starts(ranked: str) -> Column:
    """Ascending starts of the windows that occur twice or more, from sorted ``(hash, start)``."""
    def repeated(x: Column, i: Column) -> Column:
        return (F.get(ranked, i - 1)["hash"].eqNullSafe(x["hash"])
                | F.get(ranked, i + 1)["hash"].eqNullSafe(x["hash"]))

    return F.sort_array(F.transform(F.filter(ranked, repeated), lambda x: x["start"]))


def covered_words(starts: str) -> Column:
    """Words covered by windows of ``WINDOW`` words at ascending ``starts``."""
    def own(start: Column, i: Column) -> Column:
        return F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW)))

    return F.aggregate(F.transform(starts, own), F.lit(0), lambda total, x: total + x)


def normal_line(line: Column) -> Column:
    """A line's hash, whatever its case and spacing."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, WORD_GAP, " "))))


def measure(docs: DataFrame) -> DataFrame:
    """Per row its counts and its lines as ``(line hash, words)``, in one pass over the text."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "source", F.monotonically_increasing_id().alias("row"),
        F.xxhash64(text).alias("text_hash"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.array_remove(F.split(text, WORD_GAP), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(LINE_WITH_WORD)).alias("texts"))
    rows = rows.select(
        "doc_id", "source", "row", "text_hash", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("texts") - F.size(F.array_distinct("texts"))).cast("long").alias("n_dup_lines"),
        F.transform("texts", lambda x: F.struct(
            normal_line(x).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words"))).alias("lines"),
        window_hashes("words").alias("windows"))
    # Only texts with a repeated window, a minority, sort theirs.
    ranked = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))))
    rows = rows.withColumn("ranked", ranked).drop("windows")
    rows = rows.withColumn("starts", repeated_starts("ranked")).drop("ranked")
    return rows.withColumn("n_repeat_words", F.coalesce(covered_words("starts"), F.lit(0)).cast("long")).drop("starts")


def judge(docs: DataFrame, common_share: float = COMMON_SHARE, least_texts: int = LEAST_TEXTS,
          least_left: float = LEAST_LEFT) -> DataFrame:
    """Quality counts and a verdict for every row of ``docs (doc_id, source, text)``.

    A document fails the base rules with fewer than ``LEAST_WORDS`` words or with more
    than a fifth of them in repeated five-word windows.  Beyond that, a line carried by at least
    ``common_share`` of a source's distinct texts, and by ``least_texts`` or more, is boilerplate, whatever
    the size of the corpus: it is taken out everywhere but in the document with the smallest id, and a document that keeps less than
    ``least_left`` of its words is rejected.  Exact copies count as one text, so a
    page that is merely copied often does not turn its own lines into boilerplate.

    Null and empty texts have no words and fail; a null source is a host of its own;
    rows repeated whole get the same counts.  Returns ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, n_boilerplate_words, kept``.
    """
    rows = stored(measure(docs), "line-measures")
    texts = rows.groupBy("source", "text_hash").agg(F.min("row").alias("row"))
    first = rows.join(texts.select("row"), "row", "left_semi")
    hosts = texts.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("size"))
    frequent = (first.select("source", "doc_id", F.explode(F.array_distinct("lines.line")).alias("line"))
                .groupBy("source", "line").agg(F.count("*").alias("texts"), F.min("doc_id").alias("first_id"))
                .filter(F.col("texts") >= least_texts)
                .join(hosts, F.col("source").eqNullSafe(F.col("of")))
                .filter(F.col("texts") >= common_share * F.col("size"))
                .select(F.col("source").alias("host"), F.col("line").alias("common"), "first_id"))
    lost = (rows.select("row", "doc_id", "source", F.explode("lines").alias("l"))
            .join(stored(frequent, "frequent-lines"),
                  (F.col("l.line") == F.col("common")) & F.col("source").eqNullSafe(F.col("host")))
            .filter(~F.col("doc_id").eqNullSafe(F.col("first_id")))
            .groupBy("row").agg(F.sum("l.words").alias("n_boilerplate_words")))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (rows.drop("lines").join(lost, "row", "left")
            .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~failed & (left >= least_left * F.col("n_words"))).alias("kept"),
                    "n_boilerplate_words"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict for every document of the corpus."""
    return judge(read_documents(spark, folder))
