"""Queries that run each corpus operator on a full table and return a compact result per row.

Each query takes a Spark session and a directory containing the Parquet tables ``documents``
(doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Long outputs are reported as
digests to make runs easy to compare. See each operator for how it handles edge cases.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    greatest,
    length,
    lit,
    log2,
    sha2,
    size,
    transform,
)

from tradeassay.llm import bpe, language, pii, quality, sharding, top_k, warc
from tradeassay.llm.capture_index import index_captures
from tradeassay.llm.decontamination import benchmark_overlap
from tradeassay.llm.main_text import extract_main_text
from tradeassay.llm.near_duplicates import near_duplicate_groups
from tradeassay.scaling.staging import written
from tradeassay.session import make_temp_path, session_settings
from tradeassay.sources import storage

RANK_FILE = "byte_bpe_50k.tiktoken"
# Sharding sorts and writes the texts twice. To limit disk usage, clean up the first sort's shuffle
# files before the second sort starts, and compress both copies with zstd.
_SHARDING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table."""
    return spark.read.parquet(storage.require_path(spark, f"{data_dir}/{name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matching items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, cards and phone numbers per document, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k.find_nearest_neighbours(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels.

    The only metadata feature is the log2 bucket of the recorded length. Language and source are
    excluded so that the score cannot become a proxy filter for them.
    """
    doc_length = greatest(coalesce("n_chars", length("text")), lit(1))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", floor(log2(doc_length)).alias("size_class")
    )
    is_held_out = in_fold(2, of=4)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    return quality.score(docs, quality.fit(docs, train_labels, ["size_class"])).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Shard documents into a new directory and read back each one's shard, slot, size and checksum.

    ``law`` is the balancing strategy, here equal row counts. ``grown_shard`` is null because adding
    a shard would reassign all rows. ``size`` includes one byte for a separator.
    """
    output_path = output_dir or make_temp_path(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    with session_settings(spark, _SHARDING_SETTINGS):
        sharded_df = sharding.assign_shards(docs, shards, seed=seed)
        sharding.write_shards(sharded_df, output_path)
    stored_df = spark.read.schema(sharded_df.schema).parquet(output_path)
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return stored_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files in a new directory, read them back and return the merged index."""
    output_path = output_dir or make_temp_path(spark, "archives")
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), output_path)
    index = index_captures(warc.read_archives(archives, payloads=False))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *record_columns, "url_key", "captured_at", "position", "capture_number"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenise_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    return language.predict_language(docs, train_language_model(docs)).select(
        "doc_id", in_fold(1, of=3).alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_repeated_words",
    )


def in_fold(fold: int, of: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``of`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language classifier, excluding the held-out third of the documents."""
    return language.fit(docs.filter(~in_fold(1, of=3)))


def tokenise_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``token_ids`` and digests per document; the directory defaults to ``$TOKENIZER_DIR``."""
    vocabulary = bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return bpe.encode(docs, vocabulary, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
