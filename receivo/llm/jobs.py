"""The operators applied to the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receivo.llm import (approximate_search, exact_search, language_model, line_templates, merkle, mixing,
                         near_duplicates, packing, personal_data, phrases, repeated_text,
                         similar_sets, toxicity, vectors)


def source_mix_job(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs, pieces = mixing.mix_sources(spark.read.parquet(f"{path}/documents.parquet"))
    taken = pieces.groupBy("doc_id", "row").agg(F.sum("n_words").alias("taken"))
    return docs.join(taken, ["doc_id", "row"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def sequence_packing_job(spark: SparkSession, path: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def line_dedup_job(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    return line_templates.drop_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def personal_data_job(spark: SparkSession, path: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(spark.read.parquet(f"{path}/documents.parquet"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    base = of(*personal_data.BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def _held_out(parts: int):
    """Whether a document's hash puts it in the first of `parts` equal parts, kept from all training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def toxicity_job(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth of the labels."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train_on(docs, labels.filter(~_held_out(5)))
    scored = toxicity.score_toxicity(docs.select("doc_id", "lang", "text"), model)
    return scored.select("doc_id", _held_out(5).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "is_toxic")


def language_model_job(spark: SparkSession, path: str) -> DataFrame:
    """Log probability of every document, by a model that never saw the held-out tenth of them."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", _held_out(10).alias("held_out"), "text")
    return language_model.score_texts(docs, docs.filter(~F.col("held_out")))


def near_duplicates_job(spark: SparkSession, path: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stands for it."""
    groups = near_duplicates.find_near_duplicates(spark.read.parquet(f"{path}/documents.parquet"))
    component = F.col("first.doc_id")
    return groups.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.when(F.col("doc_id").isNull(), F.col("first").eqNullSafe(F.struct("doc_id", "text_id")))
                         .otherwise(component == F.col("doc_id")).alias("kept"))


def exact_search_job(spark: SparkSession, path: str) -> DataFrame:
    """The twenty largest inner products for every twentieth vector, in steps of 1/64."""
    rows = spark.read.parquet(f"{path}/embeddings.parquet").filter(vectors.is_finite("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    data = rows.select("vec_id", steps.alias("vector"))
    return exact_search.largest_products(data.filter("vec_id % 20 = 0"), data, 20)


def approximate_search_job(spark: SparkSession, path: str) -> DataFrame:
    """Ten near neighbours of every hundredth vector."""
    data = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return approximate_search.nearest(data.filter("vec_id % 100 = 0"), data, 10)


def repeated_text_job(spark: SparkSession, path: str) -> DataFrame:
    """What stays of every document once strings of 200 bytes that repeat anywhere are removed."""
    cut = repeated_text.remove_repeated(spark.read.parquet(f"{path}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def manifest_job(spark: SparkSession, path: str) -> DataFrame:
    """The hash-tree manifest of all documents, checked against texts of which half lost their line feeds."""
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle.prove_rows(spark.read.parquet(f"{path}/documents.parquet"), received).drop("row_no")


def phrases_job(spark: SparkSession, path: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(spark.read.parquet(f"{path}/documents.parquet"))


def similar_documents_job(spark: SparkSession, path: str) -> DataFrame:
    """The group of documents with four fifths of their wording in common that each document belongs to."""
    groups = similar_sets.join_similar(spark.read.parquet(f"{path}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))
