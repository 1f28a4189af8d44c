"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.cli import run_jobs_cli
from trendmart.llm import decontamination, packing, pii, quality, simhash
from trendmart.llm.corpus import in_fold
from trendmart.llm.jobs import PACKING_TOKENIZER
from trendmart.scratch import resolve_output_folder
from trendmart.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels`` with a 20% holdout.

    Null text is scored as an empty string, and duplicate rows are all kept or all dropped. If
    there are no labels, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(0))
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked when their SimHashes over four-word shingles differ by at most four bits.
    Identical rows are reduced to one. Null and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram, or an entire shorter item, from ``benchmark``.

    Rows with null or blank text are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists.

    No rows are dropped, and null text remains null.
    """
    redacted = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return the pieces with token ids and checksums.

    Null or empty text produces only the end-of-document token.
    """
    return packing.pack_documents(docs, PACKING_TOKENIZER).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Output goes to ``<output_root>/<stage>``, which must not already exist, or to scratch
    directories if ``output_root`` is not set.
    """
    root = resolve_output_folder(spark, output_root)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(str(root / name))
        docs = spark.read.parquet(str(root / name))
    return docs


if __name__ == "__main__":
    run_jobs_cli({"run": run}, "corpus_pipeline")
