"""The operators applied to the text tables of a folder, each over the whole table.

Every function takes (spark, folder) and returns a DataFrame. Learning queries hold out a
fixed part of the documents by a checksum of their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.article_text import extract_articles
from salescope.llm.backoff_lm import score_documents
from salescope.llm.language_crf import identify_languages
from salescope.llm.line_dedup import remove_repeated_lines
from salescope.llm.link_trust import judge_urls
from salescope.llm.ngram_join import similar_documents
from salescope.llm.phrase_index import contamination
from salescope.llm.repeated_spans import remove_repeats
from salescope.llm.source_mix import mix_sources
from salescope.llm.vector_links import similar_vectors
from salescope.llm.warc import read_archives, write_archives
from salescope.workspace import new_run_dir

#: Hosts and paths that are trusted or blocked; all other hosts are judged by their links.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checksum_part(parts: int, part: int) -> Column:
    """Whether a document is in one of ``parts`` equal parts of all ids."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its host's links."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which training reads the documents, with sources at target weights."""
    return mix_sources(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of four fifths of them."""
    return score_documents(table(spark, folder, "documents"), checksum_part(5, 1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    held_out = checksum_part(4, 2)
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to compressed WARC archives and read back, one row for each record."""
    path = new_run_dir(spark, "warc_archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one already has, and a digest of the rest."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return similar_vectors(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word sequences."""
    return similar_documents(table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that an earlier line repeats."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    return extract_articles(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
