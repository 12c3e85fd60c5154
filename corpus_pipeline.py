"""A training corpus from raw documents, in five stages.

Each stage takes (spark, documents, folder of tables) and returns what is left of the
documents, with the same columns; the last returns them in the order in which to read them. Stages
are written as Parquet in between, so a later one starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.language_crf import UNKNOWN, identify_languages
from salescope.llm.line_dedup import remove_repeated_lines
from salescope.llm.ngram_join import similar_documents
from salescope.llm.phrase_index import contamination
from salescope.llm.queries import table
from salescope.llm.source_mix import mix_sources
from salescope.workspace import stored

#: Mean probability that a document's language needs at least.
LEAST_LANGUAGE_SCORE = 0.5


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its own columns of these names renamed, and the names to change back."""
    own = {f"_own_{name}": name for name in names if name in docs.columns}
    return docs.withColumnsRenamed({name: new for new, name in own.items()}), own


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without one clear language."""
    free, own = _set_aside(docs, "lang_pred", "score")
    named = identify_languages(free, F.lit(True))
    named = named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return named.drop("lang_pred", "score").withColumnsRenamed(own).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier line repeats, exactly or nearly. Documents that lose all their words or three
    quarters of their lines are copies of others and dropped, not kept as fragments."""
    free, own = _set_aside(docs, "n_lines", "n_removed")
    cut = remove_repeated_lines(free)
    left = F.col("text").rlike(r"[^\x20\x09-\x0D]") & (4 * F.col("n_removed") < 3 * F.col("n_lines"))
    cut = cut.where((F.col("n_removed") == 0) | left).drop("n_lines", "n_removed").withColumnsRenamed(own).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    first = similar_documents(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first.hint("merge"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = contamination(docs, table(spark, sf_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(stored(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def order_by_source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts in training order, a row for each time that one is read, with sources at target weights."""
    return mix_sources(docs).join(docs.select("doc_id", "text"), "doc_id")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("source_mix", order_by_source_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the cleaned texts in training order."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
