"""A training corpus from raw documents, in five stages.

Every stage takes ``(spark, docs, data_dir)``, where ``docs`` has the columns of
the ``documents`` table, and works on all that the stage before it kept. Its
result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.bpe import encode_text
from rollcall.llm.decontaminate import find_passages
from rollcall.llm.language import UNDETERMINED, identify_language, train_language_model
from rollcall.llm.near_duplicates import near_duplicates
from rollcall.llm.queries import read, tokenizer
from rollcall.llm.secrets import find_secrets, mask_secrets
from rollcall.sources.sinks import new_run_dir, write_snapshot

# Below this mean probability no language is settled; even an even mix of two languages is above it.
LEAST_SCORE = 0.4


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that ``docs`` has labels for; texts without letters go."""
    model = train_language_model(docs, "text", "lang")
    rows = docs.select(F.struct("*").alias("doc"), identify_language(F.col("text"), model).alias("found"))
    return rows.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= LEAST_SCORE)).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Repeated rows go. Different texts with one id stay together if one of them is
    to stay, and rows without id stay unless they repeat each other.
    """
    kept = near_duplicates(docs, "doc_id", "text").where("kept").select("doc_id").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("doc"))
    known = rows.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text_key"])
    return known.unionByName(rows.where("doc_id is null").dropDuplicates(["text_key"])).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    rows = find_passages(docs, "text", read(spark, data_dir, "benchmark"), "item_id", "text")
    return rows.where(F.size("found.passages") == 0).select("doc.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by the name of their kind."""
    rows = docs.select(F.struct("*").alias("doc"), find_secrets(F.col("text")).alias("found"))
    text = mask_secrets(F.col("doc.text"), F.col("found"))
    new = {"text": text, "n_chars": F.when(F.size("found") > 0, F.length(text)).otherwise(F.col("doc.n_chars")).cast("long")}
    return rows.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    ids = docs.select("doc_id", encode_text(F.col("text"), tokenizer()).alias("tokens"))
    return ids.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("credentials", mask_credentials),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_snapshot(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
