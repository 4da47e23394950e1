"""The text and vector operators applied to whole tables, one function per query.

Each takes ``(spark, data_dir)`` and reads ``documents``, ``benchmark`` or
``embeddings`` there. Texts and lists are summed up as SHA-256 digests, so that
results can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.bpe import Tokenizer, decode_tokens, encode_text
from rollcall.llm.decontaminate import count_words, covered_words, find_passages
from rollcall.llm.exact_duplicates import exact_duplicates
from rollcall.llm.language import identify_language, train_language_model
from rollcall.llm.letters import lower_ascii
from rollcall.llm.lexical_search import search_documents
from rollcall.llm.licenses import find_licenses, known_licenses
from rollcall.llm.merkle import fold, merkle_manifest, record_digest
from rollcall.llm.near_duplicates import near_duplicates
from rollcall.llm.neighbours import nearest_neighbours
from rollcall.llm.repeated_bytes import remove_repeats
from rollcall.llm.repeated_sentences import remove_repeated_sentences
from rollcall.llm.secrets import find_secrets
from rollcall.llm.shards import assign_shards
from rollcall.sources.tables import table_path

BASE_KINDS = ("assign", "access", "hex")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(folder: str | None = None) -> Tokenizer:
    """The 50k byte-level vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the credentials in its text: counts, a digest of the basic kinds and all places."""
    found = read(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda f: f["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words repeat a passage of the benchmark, and of which items."""
    found = find_passages(read(spark, data_dir, "documents"), "text", read(spark, data_dir, "benchmark"), "item_id", "text")
    n_hit = covered_words(F.col("found.passages")).cast("long")
    rows = found.select("doc.doc_id", count_words(F.col("doc.text")).alias("n_words"), n_hit.alias("n_hit"), F.array_sort("found.items").alias("items"))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document what is left after removing every 200-byte passage that also starts elsewhere."""
    left = remove_repeats(read(spark, data_dir, "documents"), "doc_id", "text")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its token ids and the text decoded from them, as digests."""
    words = tokenizer()
    ids = read(spark, data_dir, "documents").select("doc_id", encode_text(F.col("text"), words).alias("ids"))
    both = ids.select("doc_id", "ids", decode_tokens(F.col("ids"), words).alias("decoded"))
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out() -> Column:
    """A fixed quarter of the documents, by id, that language models are not trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its language, by a model trained on the documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out()), "text", "lang")
    found = docs.select("doc_id", held_out().alias("held_out"), identify_language(F.col("text"), model).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.lang").alias("lang_pred"), "f.score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the licence that it is, and the licences that its lines name."""
    return find_licenses(read(spark, data_dir, "documents"), "doc_id", "text", known_licenses(spark))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its group of near duplicates, on three-word shingles at 85 % overlap."""
    return near_duplicates(read(spark, data_dir, "documents"), "doc_id", "text", width=3, percent=85)


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its text without the sentences that repeat a passage of an earlier document."""
    return remove_repeated_sentences(read(spark, data_dir, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by id."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the shard that it goes to."""
    return assign_shards(read(spark, data_dir, "documents"), "doc_id", "text")


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its place in a signed manifest, and whether a received copy still matches it.

    To show that the check works, the received copies of a fixed fifth of the documents, by id, have their text in lower case.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    other = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    received = F.when(changed, record_digest(*other, lower_ascii(F.col("text"))))
    rows = merkle_manifest(read(spark, data_dir, "documents"), "doc_id", "source", record_digest(*other, F.col("text")), received)
    beside = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    folded = rows.withColumn("folded_root", fold(F.coalesce("extra", "leaf"), F.col("steps")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def passages_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their terms."""
    found = search_documents(read(spark, data_dir, "documents"), "doc_id", "text", read(spark, data_dir, "benchmark"), "item_id", "text")
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the group of equal texts that it belongs to, and the one that stays."""
    rows = exact_duplicates(read(spark, data_dir, "documents"), "doc_id", "text")
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
