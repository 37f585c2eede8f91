"""Queries that apply the text operators to whole tables in a data directory, replacing long outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    chat,
    fingerprints,
    language,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    urls,
)
from tallyhouse.llm.expressions import coalesce_empty
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.scratch import materialize

# Static URL rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)
# Hostname keywords that indicate gambling, drug, adult and advertising sites.
SPAM_WORDS = (
    "bet bets betting casino poker pills viagra porn xxx ads adserver tracker".split()
)


def load_encoder(file_name: str, tokenizer_dir: str | None = None) -> bpe.Encoder:
    """Load a vocabulary from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.Encoder.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def rendezvous_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, plus its shard assignment if one more shard were added."""
    text_bytes = coalesce_empty("text").cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    grown_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.equal_weights(num_shards + 1)
    )
    weights = sharding.equal_weights(num_shards)
    return sharding.assign_shards(
        materialize(records), weights, tiebreak=["text_crc32", "size"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard.alias("grown_shard"),
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, length: int = 400, report_length: int = 250
) -> DataFrame:
    """Return per-document statistics for removing all duplicate substrings of 400 bytes or more.

    A duplicate passage of just over 50 words is usually below that threshold and is kept. ``n_repeated`` still
    reports it: it counts the bytes in repeats of 250 bytes or more, whether or not they were removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(coalesce_empty("text")).cast("long")
    n_repeated = F.aggregate(
        "repeated_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return repeats.remove_repeats(
        docs, length, report_length=min(report_length, length)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
        n_repeated.alias("n_repeated"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-mask text parsed back from the formatted output."""
    parsed = F.struct(
        chat.parse_chat(F.col("formatted")).alias("turns"),
        F.array_join(
            chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss_text"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        chat.format_chats(turns)
        .select("*", F.inline(F.array(parsed)))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            _sha256(F.array_join(lines, "")).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            _sha256("loss_text").alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "escape_level",
        )
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoder = load_encoder("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), encoder)
    encoded = encoded.select(
        "doc_id",
        "ids",
        F.coalesce(F.try_element_at("stops", F.lit(-1)), F.lit(0)).alias("end"),
    )
    return bpe.decode(encoded, encoder).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded_bytes").alias("decoded_sha256"),
        F.col("end").cast("long").alias("covered_chars"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, with cutoffs calibrated per language on the labels."""
    results = quality.evaluate_quality(
        *[read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")]
    )
    return results.withColumns(
        {
            "failed_rules": F.array_join("failed_rules", ","),
            "cutoffs": F.to_json("cutoffs"),
        }
    )


def edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's edit fingerprint and cluster of near-duplicates differing in up to 10% of characters."""
    return fingerprints.cluster_by_edit_distance(
        read_corpus_table(spark, data_dir, "documents")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with the static rules, falling back to a tree model trained to detect spam hosts."""
    rule_structs = [F.struct(*map(F.lit, rule)) for rule in URL_RULES]
    rules = (
        spark.range(1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("host", "path", "verdict")
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.filter_urls(
        pages, rules, urls.train_url_model(urls.label_by_host_words(pages, SPAM_WORDS))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into sequences of 1,024 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoder = load_encoder("byte_bpe_50k.json", tokenizer_dir)
    return packing.pack_documents(
        docs, encoder, capacity=1024, end_id=2, keep_ids=False
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained without the 25% marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
