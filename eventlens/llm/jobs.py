"""The operators applied to the tables of a folder: documents, pages, embeddings, labels and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import alignment, ann, attribution, bpe, contamination, language, lines, merkle, mixing, pages, quality, similar, warc
from eventlens.session import work_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return ann.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts, the verdict of the line frequency rules and the digest of the remaining text for every document."""
    judged = lines.line_frequency_rules(_table(spark, folder, "documents"))
    return judged.withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return attribution.count_section_tokens(_table(spark, folder, "documents"), bpe.read_ranks())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of their decoded bytes."""
    return bpe.encode_documents(_table(spark, folder, "documents"), bpe.read_ranks()).drop("ids")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of similar documents that every document is in."""
    return similar.similar_groups(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its web archive record, written and read back, without the payload."""
    root = work_root(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), f"{root}/archives", root)
    return warc.read_archives(spark, f"{root}/archives").drop("payload")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text, its source and its language edition."""
    judged = quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "text_quality", "group_quality", "quality", "accepted")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes, and the slot where it begins."""
    return mixing.mix_sources(_table(spark, folder, "documents")).drop("places")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(_table(spark, folder, "pages"))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in a Merkle manifest, tested against altered texts.

    Line feeds are taken out of the texts of about half of the documents; only documents
    without any still lead to the root.
    """
    docs = _table(spark, folder, "documents")
    leaf = lambda text: merkle.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = F.when(altered, leaf(F.translate("text", "\n", ""))).otherwise(leaf(F.col("text")))
    proven = merkle.prove(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), found.alias("found")))
    folded = proven.withColumn("folded_root", merkle.fold(F.col("found"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_hash(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that every document shares with benchmark items, and a digest of the items' ids."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in two vocabularies, how they are linked, and a digest of the groups."""
    aligned = alignment.align_tokenizers(_table(spark, folder, "documents"), alignment.read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
