"""From raw documents to a tokenised, weighted training mix, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage's result as Parquet below the session's checkpoint folder and reads it again, so
a lost executor costs no more than the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, language, mixing, quality, similar
from eventlens.session import work_root

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5
#: Tables of ids with up to this many rows go to every task; larger ones are joined by a shuffle of the texts.
BROADCAST_IDS = 2_000_000
#: Pieces of text whose tokens a task keeps: executors that ran the earlier stages have less memory to spare.
KEPT_PIECES = 60_000
#: Columns of documents that stages read or change; all others are passed on.
READ_COLUMNS = ("doc_id", "text", "lang", "source")


def _ids(table: DataFrame, name: str) -> DataFrame:
    """The table, written once, and marked for broadcasting if it is small enough."""
    path = f"{work_root(table.sparkSession, name)}/ids"
    table.write.parquet(path)
    table = table.sparkSession.read.parquet(path)
    return F.broadcast(table) if table.count() <= BROADCAST_IDS else table


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """The documents, written once, with a number in ``_row`` that tells them apart: ids may be null or repeated."""
    path = f"{work_root(docs.sparkSession, name)}/rows"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with other names for the columns that no stage reads, so that none clashes, and how to get all back."""
    names = {name: name if name in READ_COLUMNS else f"_given{place}" for place, name in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    docs, given = _set_aside(docs)
    return quality.judge_quality(docs, labels).filter("accepted").select(given)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told, with that language as ``lang``."""
    docs, given = _set_aside(docs)
    model = language.fit_language_model(docs)
    found = docs.withColumn("_found", language.predict_language(model, F.col("text")))
    known = (F.col("_found.lang") != language.UNDETERMINED) & (F.col("_found.score") >= MIN_LANGUAGE_SCORE)
    return found.filter(known).withColumn("lang", F.col("_found.lang")).select(given)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id, or any if all ids are null."""
    docs, given = _set_aside(docs)
    rows = _numbered(docs, "similar-rows")
    groups = similar.similar_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    turn = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    firsts = groups.join(rows.select("_row", turn.alias("turn")), "_row").groupBy("component_id").agg(F.min("turn")["_row"].alias("_row"))
    dropped = _ids(groups.join(firsts, "_row", "left_anti").select("_row"), "similar-ids")
    return rows.join(dropped, "_row", "left_anti").select(given)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix begins it (not at all, once or twice), in the order of the mix."""
    docs, given = _set_aside(docs)
    rows = _numbered(docs, "mixed-rows")
    places = _ids(mixing.mix_sources(rows, row_column="_row").select("_row", F.explode("places").alias("_place")), "mixed-ids")
    return rows.join(places, "_row").repartitionByRange("_place").sortWithinPartitions("_place").select(given)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document of the mix, with digests of tokens and decoded text."""
    return bpe.encode_documents(docs, bpe.read_ranks(), KEPT_PIECES)


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's result."""
    root = work_root(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/stage{number}")
        docs = spark.read.parquet(f"{root}/stage{number}")
    return docs
