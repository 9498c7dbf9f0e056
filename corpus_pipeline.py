"""Turns a folder's documents into token ids for training a language model, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.llm import language, lines, mixing, pieces, simhash
from sheetmart.llm.common import free_name
from sheetmart.llm.jobs import documents, piece_model
from sheetmart.sources.tables import new_run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; unlabelled ones get their label.

    Texts without a letter and texts between two languages go.
    """
    name = free_name(docs, "language")
    found = language.identify(docs, language.train(docs), name=name)
    found = found.where((F.col(f"{name}.lang_pred") != language.UNKNOWN) & ~F.col(f"{name}.ambiguous"))
    return found.withColumn("lang", F.coalesce("lang", f"{name}.lang_pred")).drop(name)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    cleaned = lines.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id.

    Rows without an id come after all others, and of rows with equal ids one comes first.
    """
    row, out = free_name(docs, "row"), new_run_folder(spark, "rows")
    # Only written numbers are sure to be the same each time the rows are read.
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{out}/docs")
    docs = spark.read.parquet(f"{out}/docs")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col(row).alias("row"))
    found = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = found.where("doc_id = component_id").select(F.col("doc_id.row").alias(row))
    return docs.join(kept, row, "left_semi").drop(row)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    name = free_name(docs, "mix")
    return mixing.take_copies(mixing.mix_sources(docs, name=name), name)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document, with the next best segmentations."""
    encoded = pieces.encode(docs.select("doc_id", "lang", "source", "text"), piece_model())
    return encoded.select("doc_id", "lang", "source", "pieces.*")


#: Each function takes (spark, docs, folder) and gets what the one before returned.
STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop boilerplate lines", drop_boilerplate),
    ("keep one of near-duplicates", keep_one_of_each),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``{folder}/documents.parquet``.

    Each stage's result is written under the session's checkpoint folder and read from there by the
    next, so a lost executor costs no more than the stage it worked on.
    """
    docs, out = documents(spark, folder), new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
