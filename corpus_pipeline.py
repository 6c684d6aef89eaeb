"""From raw documents to token ids for training a language model.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. Its result is
written as Parquet in the shared output folder and read again as the next one's
``docs``, so lost executors cost no more than the running stage. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import decontaminate, language, personal_data, pieces, simhash
from gridcast.plans.common import run_folder
from gridcast.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, which fills a missing ``lang``; those without text or letters go."""
    found = F.array(language.predict(F.col("text"), language.train(docs))["lang_pred"])
    # As a filter and a column, the prediction would run twice for each text.
    told = docs.select("*", F.explode(F.array_remove(found, language.UNDETERMINED)).alias("_told"))
    return told.withColumn("lang", F.coalesce("lang", "_told")).drop("_told")


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: three-word shingles, two bits at most."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind, as in ``<email>``."""
    text = personal_data.mask(F.col("text"), personal_data.train(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and whether decoding these gives the text again."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = docs.withColumn("_found", pieces.round_trip(F.col("text"), model))
    return found.select(*docs.columns, F.col("_found.ids").alias("piece_ids"),
                        (F.col("_found.decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language identification", identified),
    ("near-duplicates", distinct),
    ("benchmark decontamination", decontaminated),
    ("personal data", masked),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
