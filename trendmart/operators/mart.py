"""Build the trends mart from anchor tables keyed by table name.

The mart combines two branches, which intentionally join different tables:

* ages: Trend_Name, Contains, Requested, User_Birthdate, User_Gender, Lives and Region_Name;
* texts: Contains, Request_Text, Requested, User_Gender and Lives.

Both count joined rows, so duplicates multiply the counts. They are computed on weighted bags
(multisets), and users are pre-aggregated by region, age and gender before requests are joined to
trends. This avoids a cross product of users with trends or texts when millions of rows share a
request id.
"""

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null
from trendmart.functions.people import calendar_age, gender_name, rounded_mean
from trendmart.operators.bags import WEIGHT, join_bags, tally
from trendmart.operators.contenders import find_top_k_candidates, order_by_count_desc
from trendmart.operators.frames import min_row_per_key, top_k_per_group
from trendmart.operators.key_counts import KeyCounts
from trendmart.operators.skew import HotKeys
from trendmart.scratch import materialize

TEXT_TABLES = ("Contains", "Request_Text", "Requested", "User_Gender", "Lives")
AGE_TABLES = (
    "Trend_Name",
    "Contains",
    "Requested",
    "User_Birthdate",
    "User_Gender",
    "Lives",
    "Region_Name",
)
MART_TABLES = (*AGE_TABLES, "Request_Text")

GROUP_KEYS = ["trend_id", "region_id"]
GENDER_GROUP_KEYS = [*GROUP_KEYS, "gender"]
TOP_TEXTS = 5


class TrendsMart:
    """Builds the mart and its intermediate results from the tables of one snapshot.

    ``key_counts`` maps ``(table, column)`` to precomputed counts for hot key detection. Columns
    without an entry are sampled.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        key_counts: Mapping[tuple[str, str], KeyCounts] | None = None,
    ):
        self._tables = tables
        self._key_counts = key_counts or {}
        self._busy_users = self._hot_keys("Requested", "user_id")
        self._reused_ids = self._hot_keys("Requested", "request_id", multiplies=True)

    def rows(self, as_of: date, k: int = TOP_TEXTS) -> DataFrame:
        """Return the mart in its stored form: sorted by trend and region id, without the ids."""
        return self.rows_with_ids(as_of, k).orderBy(*GROUP_KEYS).drop(*GROUP_KEYS)

    def rows_with_ids(self, as_of: date, k: int = TOP_TEXTS) -> DataFrame:
        """Return the mart with its ids. ``gender_stats`` is ``{}`` for groups without text rows."""
        age_stats = deduplicate_by_trend_region(self.age_statistics(as_of))
        return age_stats.join(self.gender_statistics(k), GROUP_KEYS, "left").select(
            *GROUP_KEYS,
            F.col("trend_name").alias("trend"),
            "region",
            "request_count",
            "min_age",
            "avg_age",
            "max_age",
            F.coalesce("gender_stats", F.lit("{}")).alias("gender_stats"),
        )

    def age_facts(self, as_of: date) -> DataFrame:
        """Return the age branch, without names: a bag of ``trend_id, region_id, request_id, age``.

        The User_Gender join adds no columns, but it filters and multiplies rows like the others.
        """
        age = calendar_age("birthdate", as_of).alias("age")
        ages = tally(self._tables["User_Birthdate"], "user_id", age)
        users = join_bags(
            ages, tally(self._tables["User_Gender"], "user_id"), "user_id"
        )
        return self._request_groups(users, "age")

    def with_names(self, facts: DataFrame) -> DataFrame:
        """Join a bag to every ``trend_name`` and ``region`` name that matches its ids."""
        trends, regions = self._names()
        named_facts = join_bags(facts, trends, self._hot_keys("Contains", "trend_id"))
        return join_bags(named_facts, regions, self._hot_keys("Lives", "region_id"))

    def age_statistics(self, as_of: date) -> DataFrame:
        """Compute the request count and min, mean and max age per trend, region and name pair.

        The mean is over requests, not users. Names scale a group's count but not its ages, so they
        are joined after aggregation, which removes the skew on trend and region.
        """
        weight, age = F.col(WEIGHT), F.col("age")
        age_sum = F.sum(weight.cast("double") * age)
        non_null_age_count = F.sum(F.when(age.isNotNull(), weight))
        stats = (
            self.age_facts(as_of)
            .groupBy(*GROUP_KEYS)
            .agg(
                F.sum(weight).alias(WEIGHT),
                F.min(age).alias("min_age"),
                rounded_mean(age_sum, non_null_age_count).alias("avg_age"),
                F.max(age).alias("max_age"),
            )
        )
        measures = weight.alias("request_count"), "min_age", "avg_age", "max_age"
        trends, regions = self._names()
        named_stats = join_bags(
            join_bags(stats, trends, "trend_id"), regions, "region_id"
        )
        return named_stats.select(
            "trend_id", "trend_name", *measures, "region_id", "region"
        )

    def text_facts(self) -> DataFrame:
        """Return the text branch: a bag of ``trend_id, region_id, request_id, gender_id, text``."""
        return join_bags(self._request_texts(), self._gender_groups(), self._reused_ids)

    def text_counts(self) -> DataFrame:
        """Count requests per text, gender code, region and trend."""
        return tally(self.text_facts(), "text", "gender_id", *GROUP_KEYS).select(
            F.col("text").alias("request_text"),
            F.col(WEIGHT).alias("request_count"),
            "gender_id",
            "region_id",
            "trend_id",
        )

    def gender_totals(self) -> DataFrame:
        """Count requests per trend, region and gender, across all texts."""
        return self._totals_without_texts(
            self._tables["Request_Text"], self._gender_groups()
        )

    def gender_statistics(self, k: int = TOP_TEXTS) -> DataFrame:
        """Build ``gender_stats`` per trend and region: JSON of totals and top texts by gender."""
        if not self._reused_ids:
            return build_gender_json(
                top_texts(count_texts_by_gender(self.text_facts()), k)
            )
        texts = materialize(self._request_texts())
        groups = materialize(self._gender_groups())
        is_hot = self._reused_ids.is_hot
        non_hot_facts = join_bags(
            texts.filter(~is_hot), groups.filter(~is_hot), "request_id"
        )
        counts = find_top_k_candidates(
            _count_by_gender(non_hot_facts, "text"),
            texts.filter(is_hot),
            _count_by_gender(groups.filter(is_hot), "request_id"),
            GENDER_GROUP_KEYS,
            k,
        ).withColumnRenamed(WEIGHT, "request_count")
        return build_gender_json(
            top_texts(counts, k, self._totals_without_texts(texts, groups))
        )

    def _hot_keys(self, table: str, column: str, multiplies: bool = False) -> HotKeys:
        precomputed_counts = self._key_counts.get((table, column))
        return HotKeys(self._tables[table], column, multiplies, precomputed_counts)

    def _names(self) -> tuple[DataFrame, DataFrame]:
        return (
            tally(
                self._tables["Trend_Name"],
                "trend_id",
                F.col("name").alias("trend_name"),
            ),
            tally(
                self._tables["Region_Name"], "region_id", F.col("name").alias("region")
            ),
        )

    def _request_texts(self) -> DataFrame:
        """Return the request texts, pre-aggregated if any request id is hot.

        The other side of the join is already weighted, so aggregating is not worthwhile otherwise.
        """
        texts = self._tables["Request_Text"].select("request_id", "text")
        return tally(texts, *texts.columns) if self._reused_ids else texts

    def _gender_groups(self) -> DataFrame:
        genders = tally(self._tables["User_Gender"], "user_id", "gender_id")
        return self._request_groups(genders, "gender_id")

    def _request_groups(self, users: DataFrame, attribute: str) -> DataFrame:
        """Return a bag of ``request_id, trend_id, region_id`` and the given user ``attribute``."""
        user_regions = tally(self._tables["Lives"], "user_id", "region_id")
        requested = self._tables["Requested"].select("user_id", "request_id")
        requesters = join_bags(
            requested, join_bags(users, user_regions, "user_id"), self._busy_users
        )
        requesters = self._per_request(
            requesters, self._reused_ids, "region_id", attribute
        )
        return join_bags(requesters, self._request_trends, "request_id")

    @cached_property
    def _request_trends(self) -> DataFrame:
        """The Contains table aggregated by request and trend.

        Unless the table is already weighted, duplicate listings can make any request id hot.
        """
        contains = self._tables["Contains"]
        is_weighted = WEIGHT in contains.columns
        hot_ids = (
            self._reused_ids
            if is_weighted
            else self._hot_keys("Contains", "request_id")
        )
        return self._per_request(contains, hot_ids, "trend_id")

    def _per_request(
        self, bag: DataFrame, hot_ids: HotKeys, *columns: str
    ) -> DataFrame:
        """Aggregate by request id and ``columns``, co-partitioned with all other such aggregates.

        One task holds several aggregates at once, so the partition count scales with the number of
        requests. If any id is hot, aggregate before repartitioning to reduce skew.
        """
        shuffle = self._reused_ids.shuffle
        if hot_ids:
            return shuffle(tally(bag, "request_id", *columns))
        return tally(shuffle(bag), "request_id", *columns)

    def _totals_without_texts(self, texts: DataFrame, groups: DataFrame) -> DataFrame:
        """Compute gender totals from per-request text counts; the text values are not needed."""
        facts = join_bags(
            self._per_request(texts, self._reused_ids), groups, "request_id"
        )
        return _count_by_gender(facts).withColumnRenamed(WEIGHT, "gender_total")


def deduplicate_by_trend_region(statistics: DataFrame) -> DataFrame:
    """Keep one row per trend and region id: the one with the smallest ``trend_name, region``."""
    return min_row_per_key(statistics, GROUP_KEYS, ["trend_name", "region"])


def count_texts_by_gender(facts: DataFrame) -> DataFrame:
    """Count facts per trend, region, gender label and text, merging codes that share a label."""
    return _count_by_gender(facts, "text").withColumnRenamed(WEIGHT, "request_count")


def top_texts(
    text_counts: DataFrame, k: int, totals: DataFrame | None = None
) -> DataFrame:
    """Return each gender's ``k`` most requested texts, along with its total across all texts.

    Pass ``totals`` if ``text_counts`` does not include all texts.
    """
    ranked = top_k_per_group(
        text_counts,
        GENDER_GROUP_KEYS,
        order_by_count_desc("request_count"),
        k,
        "text_rank",
    )
    if totals is None:
        total = F.sum("request_count").alias("gender_total")
        totals = text_counts.groupBy(*GENDER_GROUP_KEYS).agg(total)
    return ranked.join(totals, GENDER_GROUP_KEYS)


def build_gender_json(ranked: DataFrame) -> DataFrame:
    """Serialize ranked texts to compact JSON per trend and region, omitting absent genders.

    For example: ``{"male":{"request_count":7,"popular_keys":{"tea":2}},"female":{...}}``.
    """
    entry = F.struct("text_rank", F.struct("text", "request_count").alias("pair"))

    def summarize_gender(gender: str) -> Column:
        matches_gender = F.col("gender") == gender
        total = F.max(F.when(matches_gender, F.col("gender_total")))
        entries = F.sort_array(
            F.collect_list(F.when(matches_gender & not_null("text"), entry))
        )
        popular_keys = F.map_from_entries(entries["pair"])
        summary = F.struct(
            total.alias("request_count"), popular_keys.alias("popular_keys")
        )
        return F.when(total.isNotNull(), summary).alias(gender)

    stats_json = F.to_json(
        F.struct(summarize_gender("male"), summarize_gender("female")),
        {"ignoreNullFields": "true"},
    )
    return ranked.groupBy(*GROUP_KEYS).agg(stats_json.alias("gender_stats"))


def _count_by_gender(bag: DataFrame, *extra_keys: str) -> DataFrame:
    return tally(
        bag, *GROUP_KEYS, gender_name("gender_id").alias("gender"), *extra_keys
    )
