"""Trends by region, gender and age."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import fraction_sort_keys, not_null
from trendmart.functions.people import FEMALE, MALE, calendar_age
from trendmart.operators.frames import top_k_per_group
from trendmart.operators.mart import GENDER_GROUP_KEYS, GROUP_KEYS, TOP_TEXTS, top_texts
from trendmart.operators.searches import (
    count_searches,
    distinct_non_null,
    earliest_date_per_user,
    unambiguous_genders,
    user_genders,
    user_trend_counts,
    join_trends,
)
from trendmart.operators.skew import skew_join
from trendmart.sources.tables import STAGED_DAY, read_tables

TABLES = ("staged_requested", "staged_contains", "staged_lives_in", "staged_users")
PERCENTILES = (25, 50, 75, 90)


def top_texts_by_distinct_requests(
    searches: DataFrame,
    listings: DataFrame,
    residences: DataFrame,
    users: DataFrame,
    k: int = TOP_TEXTS,
) -> DataFrame:
    """Return the top ``k`` texts per trend, region and gender.

    Requests are counted before the join with trends fans out the rows.
    """
    enriched_searches = skew_join(
        _searches_with_request_id(searches),
        _user_demographics(users, residences),
        "user_id",
    )
    counts = enriched_searches.groupBy("region_id", "gender", "text").agg(
        F.count_distinct("request_id").alias("request_count")
    )
    ranked = top_texts(
        counts.join(distinct_non_null(listings, "trend_id", "text"), "text"), k
    )
    return ranked.select(
        *GENDER_GROUP_KEYS, "text_rank", "text", "request_count", "gender_total"
    )


def top_texts_per_gender(
    spark: SparkSession, data_dir: str, k: int = TOP_TEXTS
) -> DataFrame:
    """List each gender's most requested texts per trend and region as flat rows.

    Unlike the mart, this counts distinct request ids, so duplicate rows do not affect the result.
    """
    return top_texts_by_distinct_requests(*read_tables(spark, data_dir, *TABLES), k)


def distinct_cube(
    facts: DataFrame, dimensions: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute exact distinct counts for every subset of the non-null ``dimensions``.

    A null dimension in the result marks a subtotal.

    ``cube`` with ``count_distinct`` would shuffle each fact once per grouping set. Instead, this
    collects each id's set of cube cells, which is bounded by the result size. Most ids share their
    set with many others, so only the distinct sets are expanded to subtotals.
    """
    ids = facts.select(
        F.struct(*dimensions).alias("cell"),
        F.posexplode(F.array(*measures.values())).alias("measure", "id"),
    )
    cell_sets = ids.groupBy("measure", "id").agg(
        F.sort_array(F.collect_set("cell")).alias("cells")
    )
    distinct_sets = cell_sets.groupBy("measure", "cells").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("ids")
    )
    cells = distinct_sets.repartition("id").select(
        "measure", "id", "ids", F.inline("cells")
    )
    for name in dimensions:
        cells = cells.withColumn(name, F.explode(F.array(name, F.lit(None))))
    aggregations = [
        F.sum(F.when(F.col("measure") == index, F.col("ids"))).alias(name)
        for index, name in enumerate(measures)
    ]
    return cells.distinct().groupBy(*dimensions).agg(*aggregations)


def compute_subtotals(
    searches: DataFrame, listings: DataFrame, residences: DataFrame, users: DataFrame
) -> DataFrame:
    """Count distinct requests and users for all eight grouping sets of trend, region and gender."""
    matched_searches = join_trends(_searches_with_request_id(searches), listings).drop(
        "text"
    )
    facts = skew_join(
        matched_searches,
        _user_demographics(users, residences),
        "user_id",
        like=searches,
    )
    return distinct_cube(
        facts,
        GENDER_GROUP_KEYS,
        {"request_count": "request_id", "user_count": "user_id"},
    )


def trend_region_gender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct request and user counts at every subtotal of trend, region and gender.

    Distinct counts are not additive: a request in two trends or regions counts once in their
    subtotal.
    """
    return compute_subtotals(*read_tables(spark, data_dir, *TABLES))


def compute_age_percentiles(
    searches: DataFrame,
    listings: DataFrame,
    residences: DataFrame,
    users: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute exact percentiles and standard deviation of user ages from a per-age histogram."""
    ages = earliest_date_per_user(
        users.filter(not_null("birthdate")), "birthdate"
    ).withColumn("age", calendar_age("birthdate", as_of))
    histogram = count_searches(
        _regional_counts(searches, listings, residences).join(ages, "user_id"),
        *GROUP_KEYS,
        "age",
    )
    age = F.col("age")
    count = F.col("search_count")
    group_window = Window.partitionBy(*GROUP_KEYS)
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum(count).over(group_window.orderBy(age)),
            "total": F.sum(count).over(group_window),
            "mean": F.sum(count * age).over(group_window)
            / F.sum(count).over(group_window),
        }
    )
    return cumulative_histogram.groupBy(*GROUP_KEYS).agg(
        F.sum(count).alias("search_count"),
        *(
            F.min(F.when(F.col("so_far") * 100 >= F.col("total") * p, age)).alias(
                f"age_p{p}"
            )
            for p in PERCENTILES
        ),
        F.sqrt(F.sum(count * (age - F.col("mean")) ** 2) / F.sum(count)).alias(
            "age_stddev"
        ),
    )


def trend_age_percentiles(
    spark: SparkSession, data_dir: str, as_of: date = STAGED_DAY
) -> DataFrame:
    """Report exact age percentiles per trend and region, which are robust to outlier birthdates.

    Ages are weighted by search count and derived from each user's earliest birthdate.
    """
    return compute_age_percentiles(*read_tables(spark, data_dir, *TABLES), as_of)


def compute_affinities(
    searches: DataFrame, listings: DataFrame, residences: DataFrame
) -> DataFrame:
    """Compute each trend's share of a region's searches and its ratio to the overall share."""
    trend_region_counts = count_searches(
        _regional_counts(searches, listings, residences), *GROUP_KEYS
    )
    count = F.col("search_count")
    region_window = Window.partitionBy("region_id")
    region_share = count / F.sum(count).over(region_window)
    trend_share = (
        F.sum(count).over(Window.partitionBy("trend_id"))
        / trend_region_counts.agg(F.sum(count)).scalar()
    )
    return trend_region_counts.withColumns(
        {
            "region_share": region_share,
            "affinity": region_share / trend_share,
            "trend_rank": F.row_number().over(
                region_window.orderBy(count.desc(), "trend_id")
            ),
        }
    )


def regional_trend_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each region over- or under-indexes on each trend; 1 is average."""
    return compute_affinities(
        *read_tables(
            spark, data_dir, "staged_requested", "staged_contains", "staged_lives_in"
        )
    )


def find_distinctive_texts(
    searches: DataFrame,
    listings: DataFrame,
    users: DataFrame,
    k: int = TOP_TEXTS,
    min_searches: int = 3,
) -> DataFrame:
    """Return the top ``k`` texts per trend and gender by search share relative to the other gender.

    Shares use add-one smoothing. Users with conflicting gender values are excluded.
    """
    genders = unambiguous_genders(users).filter(not_null("gender_id"))
    text_counts = (
        skew_join(searches.select("user_id", "text"), genders, "user_id")
        .groupBy("text")
        .agg(
            F.count_if(F.col("gender_id") == MALE).alias("male"),
            F.count_if(F.col("gender_id") == FEMALE).alias("female"),
        )
    )

    def build_gender_struct(gender: str, other_gender: str) -> Column:
        return F.struct(
            F.lit(gender).alias("gender"),
            F.col(gender).alias("own_count"),
            F.col(other_gender).alias("other_count"),
        )

    matched_counts = text_counts.join(
        distinct_non_null(listings, "trend_id", "text"), "text"
    )
    unpivoted = matched_counts.select(
        "trend_id",
        "text",
        F.inline(
            F.array(
                build_gender_struct("male", "female"),
                build_gender_struct("female", "male"),
            )
        ),
    )
    group_keys = ["trend_id", "gender"]
    own_count = F.col("own_count")
    other_count = F.col("other_count")
    totals = unpivoted.groupBy(*group_keys).agg(
        F.sum(own_count).alias("own_total"), F.sum(other_count).alias("other_total")
    )
    # Totals are constant within a group, so the ranking depends only on the counts.
    sort_keys = [
        *(key.desc() for key in fraction_sort_keys(own_count + 1, other_count + 1)),
        "text",
    ]
    ranked = top_k_per_group(
        unpivoted.filter(own_count >= min_searches),
        group_keys,
        sort_keys,
        k,
        "text_rank",
    )
    ratio = ((own_count + 1) / (F.col("own_total") + 2)) / (
        (other_count + 1) / (F.col("other_total") + 2)
    )
    return ranked.join(totals, group_keys).select(
        *group_keys, "text_rank", "text", own_count, other_count, ratio.alias("ratio")
    )


def gender_distinctive_texts(
    spark: SparkSession, data_dir: str, k: int = TOP_TEXTS
) -> DataFrame:
    """Find the most distinctive texts for each gender within each trend."""
    return find_distinctive_texts(
        *read_tables(
            spark, data_dir, "staged_requested", "staged_contains", "staged_users"
        ),
        k,
    )


def _searches_with_request_id(searches: DataFrame) -> DataFrame:
    return searches.filter(not_null("request_id")).select(
        "user_id", "request_id", "text"
    )


def _user_demographics(users: DataFrame, residences: DataFrame) -> DataFrame:
    return user_genders(users).join(
        distinct_non_null(residences, "user_id", "region_id"), "user_id"
    )


def _regional_counts(
    searches: DataFrame, listings: DataFrame, residences: DataFrame
) -> DataFrame:
    return user_trend_counts(searches, listings).join(
        distinct_non_null(residences, "user_id", "region_id"), "user_id"
    )
