"""Jobs that run each operator on a full table with production settings and return a summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.llm import (
    decontamination,
    packing,
    pii,
    quality,
    repeats,
    simhash,
    token_counts,
)
from trendmart.llm.chat import format_chats
from trendmart.llm.chat_digest import compute_chat_digests
from trendmart.llm.corpus import in_fold
from trendmart.llm.language_model import LanguageModel
from trendmart.llm.mentions import KINDS, UNKNOWN_KIND
from trendmart.llm.neighbours import VectorIndex
from trendmart.sources.tables import read_table, read_tables

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = PACKING_TOKENIZER,
    capacity: int = 2048,
) -> DataFrame:
    """Pack documents into sequences and return each chunk's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(docs, tokenizer_file, capacity)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def simhash_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    docs = read_table(spark, data_dir, "documents")
    near_duplicates = simhash.find_near_duplicates(docs, shingle_words, max_distance)
    return near_duplicates.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = COUNTING_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def chat_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation and compute its checksums from the formatted text."""
    return compute_chat_digests(
        format_chats(read_table(spark, data_dir, "conversations"))
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Index all embeddings and run a k-NN query for each id divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, held_out_fold: int = 1
) -> DataFrame:
    """Train a language model with one of five folds held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(held_out_fold)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    docs, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    return decontamination.detect_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with a count for each known kind.

    ``base_sha256`` is the checksum of that list, excluding spans added by bootstrapping.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    known_kinds = [kind for kind in KINDS if kind != UNKNOWN_KIND]
    return pii.personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 400
) -> DataFrame:
    """Remove all duplicate ``window``-byte substrings and summarize the result per document."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), window
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    held_out_fold: int = 0,
    threshold: float = quality.QUALITY_THRESHOLD,
) -> DataFrame:
    """Train a quality model with one of five label folds held out, then score every document."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    is_held_out = in_fold(held_out_fold)
    model = quality.fit_quality_model(docs, labels.filter(~is_held_out))
    return quality.score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
