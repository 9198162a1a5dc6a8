"""Quality rules from how often a site repeats its lines.

Lines that recur over many different documents of one host are its furniture:
menus, notices, licence lines.  They are counted by hash, removed when they lie
above the limits, and a document that keeps too little of its text is rejected.
Copies of one text count as one document, so a popular article is not mistaken for
furniture.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import columns as C
from eventlens.session import work_root

#: A line is furniture from this many different documents of its host, however large the host is.
MIN_DOCUMENTS = 10
#: A document is depleted when less than this share of its words is left.
MIN_WORDS_LEFT = 0.5
#: Up to so many texts with furniture are sent to every executor; with more, the documents are shuffled once.
BROADCAST_TEXTS = 300_000

SYMBOLS = "#*$%&|<>"


def text_rules(text) -> dict:
    """Counts over one text: words, their characters, symbols, repeated lines and repeated windows."""
    words = C.words(text)
    filled = F.coalesce(text, F.lit(""))
    without = lambda drop: F.length(F.translate(filled, drop, ""))
    lines = F.filter(F.split(filled, "\n"), lambda x: F.length(F.translate(x, C.BLANKS, "")) > 0)
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": without(C.BLANKS).cast("long"),
        "n_symbols": (F.length(filled) - without(SYMBOLS)).cast("long"),
        "n_dup_lines": C.bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": C.bind(words, lambda w: C.repeated_window_words(w)),
    }


def normal_lines(text):
    """Each line with a word as (place, hash, words): lower case, blanks joined, digits alike."""
    plain = F.regexp_replace(F.translate(F.lower(text), "123456789", "000000000"), r"[\x20\x09\x0B-\x0D]+", " ")
    lines = F.transform(F.split(plain, "\n"), lambda x, i: F.struct(F.trim(x).alias("text"), i.alias("place")))
    return F.transform(
        F.filter(lines, lambda x: x["text"] != ""),
        lambda x: F.struct(x["place"].alias("place"), F.xxhash64(x["text"]).alias("line"), F.size(F.split(x["text"], " ")).alias("words")),
    )


def without_lines(text, places):
    """The text without the lines at ``places`` (from 0); the others stay as they are, in order."""
    keep = lambda lines: F.array_except(C.indices(F.size(lines)), places)
    return C.bind(F.split(text, "\n"), lambda lines: F.array_join(F.transform(keep(lines), lambda i: F.get(lines, i)), "\n"))


def line_frequency_rules(
    docs: DataFrame,
    host_column: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    min_share: float = 0.0,
    min_words_left: float = MIN_WORDS_LEFT,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, host) with its counts, verdict and remaining text.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated windows.
    ``text``: the text without the lines that the host repeats too often, and
    ``removed_words`` their words.  ``kept``: neither failed nor depleted.  Null and empty texts have no words and fail.  Documents with a
    null host form one host.  Repeated rows and ids each give a row of their own.
    With ``min_share``, a line must also be in that share of its host's different documents.
    """
    spark = docs.sparkSession
    root = work_root(spark, "line-rules")
    text = F.col("text")
    # Copies of a text within a host lose the same lines, so host and digest stand for the text.
    keyed = docs.select(
        "doc_id",
        F.struct(F.col(host_column).alias("name")).alias("host"),
        F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("content"),
        "text",
    )
    keyed.select("host", "content", normal_lines(text).alias("lines")).filter(F.size("lines") > 0).write.parquet(f"{root}/lines")
    different = spark.read.parquet(f"{root}/lines").groupBy("host", "content").agg(F.any_value("lines").alias("lines"))

    lines = different.select("host", "content", F.explode("lines").alias("at")).select("host", "content", "at.*")
    furniture = lines.groupBy("host", "line").agg(F.count_distinct("content").alias("documents")).filter(F.col("documents") >= min_documents)
    if min_share > 0:
        hosts = keyed.groupBy("host").agg(F.count_distinct("content").alias("host_documents"))
        furniture = furniture.join(hosts, "host").filter(F.col("documents") >= F.col("host_documents") * min_share)
    lines.join(furniture.select("host", "line"), ["host", "line"]).groupBy("host", "content").agg(
        F.sum("words").alias("removed_words"), F.collect_list("place").alias("places")
    ).write.parquet(f"{root}/removed")
    removed = spark.read.parquet(f"{root}/removed")
    if removed.count() <= BROADCAST_TEXTS:
        removed = F.broadcast(removed)

    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        keyed.join(removed, ["host", "content"], "left")
        .select("doc_id", "text", *[value.alias(name) for name, value in text_rules(text).items()], "removed_words", "places")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
        .withColumn("text", F.when(F.col("places").isNull(), text).otherwise(without_lines(text, F.col("places"))))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (C.word_count(text) >= F.col("n_words") * min_words_left))
        .drop("places")
    )
