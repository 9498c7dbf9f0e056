"""Each operator applied to a folder's tables: ``{folder}/documents.parquet`` or ``embeddings.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.llm import language, lines, mixing, passages, personal, pieces, secrets, simhash, sketches, toxicity, vectors
from sheetmart.llm.spans import counted, listed


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_model() -> pieces.PieceModel:
    """The model ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, its next best segmentations, and whether decoding agrees."""
    model = piece_model()
    encoded = pieces.encode(documents(spark, folder).select("doc_id", "text"), model)
    encoded = encoded.select("doc_id", "text", "pieces.*")
    decoded = pieces.decode(encoded, model, name="decoded")
    exact = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact")
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "score", "others", exact)


def drop_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    return lines.drop_boilerplate(documents(spark, folder).select("doc_id", "text", "source"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out fifth."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "language.*")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from ``labels`` outside the held-out quarter."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs, labels.where(~held_out), toxicity.count_letters(docs))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "toxicity.*")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(documents(spark, folder))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of its sources takes."""
    mixed = mixing.mix_sources(documents(spark, folder))
    taken = (F.col("mix.copies") * F.col("mix.size")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken)


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the patterns' spans, their digest, and all spans."""
    return _span_digest(personal.find_personal_data(documents(spark, folder)), personal.KINDS)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the patterns' spans, their digest, and all spans."""
    return _span_digest(secrets.find_secrets(documents(spark, folder)), secrets.KINDS)


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    digest = F.sha2(listed(F.col("base")), 256).alias("base_sha256")
    spans = listed(F.concat("base", "added")).alias("spans")
    return found.select("doc_id", *counted(F.col("base"), kinds), digest, spans)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half comes from the next one."""
    return sketches.compare_edits(documents(spark, folder))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long passages that stand earlier in the table."""
    found = passages.drop_repeats(documents(spark, folder))
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
