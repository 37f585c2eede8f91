"""Pipeline that filters, deduplicates, tokenizes and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage except the last
preserves the input columns. Null, empty and duplicate rows are handled as documented by each operator, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import unwrap_row, wrap_row
from tallyhouse.llm.language import has_letter, identify_languages, train_language_model
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import load_encoder
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.scratch import materialize

# Low enough to keep documents split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4
# Small enough to detect a repeated passage of 51 average-length words.
MIN_REPEAT_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the labelled documents.

    A missing ``lang`` is filled with the predicted language. If no document is labelled, there is no training
    data, so every document containing a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    scored_df = identify_languages(wrap_row(docs, text=F.col("text")), model)
    filtered_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return unwrap_row(
        filtered_df.withColumn(
            "row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
        )
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and junk texts, using thresholds calibrated on the ``labels`` table."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least 250 bytes and recompute ``n_chars`` for modified documents.

    Documents whose entire text is removed are dropped. Documents with no repeated passages, including those
    with null or empty text, are unchanged.
    """
    has_repeats = F.size("spans") > 0
    cleaned_df = remove_repeats(
        wrap_row(docs, text=F.col("text")), length=MIN_REPEAT_BYTES
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    updated_row = updated_row.withField("n_chars", F.length("kept_text").cast("long"))
    first_span = F.get("spans", 0)
    is_fully_removed = has_repeats & (
        first_span["stop"] - first_span["start"] == F.octet_length("text")
    )
    return unwrap_row(
        cleaned_df.filter(~is_fully_removed).withColumn(
            "row", F.when(has_repeats, updated_row).otherwise(F.col("row"))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their ids and positions in 1,024-token sequences."""
    return pack_documents(
        docs, load_encoder("byte_bpe_50k.json"), capacity=1024, end_id=2
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
