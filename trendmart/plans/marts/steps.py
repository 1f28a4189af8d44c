"""Intermediate mart results, for tracing unexpected values back to their source rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendmart.operators import mart
from trendmart.operators.bags import WEIGHT, tally
from trendmart.plans.marts.trends import staged_mart
from trendmart.sources.tables import STAGED_DAY


def join_trend_facts(
    spark: SparkSession, data_dir: str, as_of: date = STAGED_DAY
) -> DataFrame:
    """Join the seven tables used for age statistics; ``weight`` is each row's multiplicity."""
    source = staged_mart(spark, data_dir, mart.AGE_TABLES)
    facts = source.with_names(source.age_facts(as_of))
    return facts.select(
        "trend_id", "trend_name", "region_id", "region", "request_id", "age", WEIGHT
    )


def join_request_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five tables used for text counts; ``weight`` is each row's multiplicity."""
    facts = staged_mart(spark, data_dir, mart.TEXT_TABLES).text_facts()
    return tally(facts, "trend_id", "region_id", "request_id", "gender_id", "text")


def first_per_trend_region(
    spark: SparkSession, data_dir: str, as_of: date = STAGED_DAY
) -> DataFrame:
    """Deduplicate the age statistics, keeping one pair of names per trend and region."""
    return mart.deduplicate_by_trend_region(
        staged_mart(spark, data_dir, mart.AGE_TABLES).age_statistics(as_of)
    )


def gender_text_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per trend, region, gender label and text."""
    return mart.count_texts_by_gender(
        staged_mart(spark, data_dir, mart.TEXT_TABLES).text_facts()
    )


def gender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per trend, region and gender label across all texts."""
    return staged_mart(spark, data_dir, mart.TEXT_TABLES).gender_totals()


def gender_stats_json(
    spark: SparkSession, data_dir: str, k: int = mart.TOP_TEXTS
) -> DataFrame:
    """Return gender statistics as JSON per trend and region, including pairs not in the mart."""
    return staged_mart(spark, data_dir, mart.TEXT_TABLES).gender_statistics(k)


def attach_gender_stats(
    spark: SparkSession, data_dir: str, as_of: date = STAGED_DAY
) -> DataFrame:
    """Return the sorted mart rows, including the id columns that the stored table omits."""
    return (
        staged_mart(spark, data_dir, mart.MART_TABLES)
        .rows_with_ids(as_of)
        .orderBy(*mart.GROUP_KEYS)
    )
