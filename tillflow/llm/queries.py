"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``conversations`` as Parquet, and
returns one row per document, query or conversation part.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    decontamination, language, mixing, near_duplicates, packing, perspectives, phrases,
    resampling, sharding, token_files, toxicity, vector_index, wavelet,
)
from tillflow.llm.tables import remove_at_exit, shared_folder

SHARDS = 40
SHARD_DIMENSIONS = ("n_chars", "lang", "source")
END_ID = 2
# The tokenizer's own end-of-text token; all its ids fit 16 bits.
SEPARATOR_ID, SEPARATOR_TEXT = 49407, "<|endoftext|>"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id_col: str, folds: int) -> F.Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, held_out = _table(spark, folder, "documents"), _fold("doc_id", 3) == 1
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs, held_out = _table(spark, folder, "documents"), _fold("doc_id", 5) == 0
    dictionaries = language.learn_languages(docs.where(~held_out))
    found = language.identify_language(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts along a Hilbert
    curve over length, language and source."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return sharding.hilbert_shards(docs, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Start and length of every document, found in flat files of its token ids; the
    tokenizer lies in the folder that TOKENIZER_DIR names."""
    tokenizer, files = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), shared_folder(spark)
    token_files.write_flat_files(_table(spark, folder, "documents"), files, tokenizer, SEPARATOR_ID, SEPARATOR_TEXT)
    remove_at_exit(spark, files)
    return token_files.scan_separators(spark, files, SEPARATOR_ID, id_bytes=2)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document at 85 % of shared 3-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation written once per speaker, with that speaker trained."""
    return perspectives.render_perspectives(_table(spark, folder, "conversations"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return vector_index.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0").select("vec_id"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in wavelet files of its token
    ids; the tokenizer lies in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return wavelet.index_tokens(_table(spark, folder, "documents"), tokenizer, END_ID)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 13-word passages of the benchmark."""
    items = decontamination.benchmark_items(_table(spark, folder, "benchmark"))
    found = decontamination.find_contamination(_table(spark, folder, "documents"), items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "passages",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens; the
    tokenizer lies in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_sequences(_table(spark, folder, "documents"), tokenizer, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases per language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def importance_resample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn in proportion to how much like the benchmark
    they read; the others come without a rank."""
    docs = _table(spark, folder, "documents")
    weights = resampling.importance_weights(docs, _table(spark, folder, "benchmark"))
    return resampling.resample(weights, percent=10, seed=2024).select("doc_id", "n_features", "weight", "score", "rank")
