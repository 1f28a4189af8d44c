"""Dictionary encoding of search texts, with compact ids that are stable across loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmart.functions.columns import null_to_zero
from trendmart.operators.fingerprints import fingerprint
from trendmart.operators.ordering import number_rows
from trendmart.operators.searches import count_searches, distinct_non_null
from trendmart.operators.skew import skew_join
from trendmart.scratch import resolve_output_folder
from trendmart.sources.tables import read_tables
from trendmart.sources.versioned import VersionedTable
from trendmart.sources.warehouse import Warehouse
from trendmart.storage import StoragePath

ENCODED_SEARCHES_TABLE = "encoded.Searches"


class TextDictionary:
    """An append-only table of ``text, text_id, first_load`` with consecutive ids starting at 1."""

    def __init__(self, root: StoragePath):
        self._table = VersionedTable(
            root / "text_dictionary", "text string, text_id bigint, first_load int"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def extend(self, df: DataFrame, load: object) -> None:
        """Append a load's new texts, assigning the next available ids in code point order.

        Loads are numbered in arrival order. A replayed load (same name and texts) is skipped.
        """
        batch_id = f"{load} {fingerprint(df.select('text'))}"
        if self._table.has_batch(batch_id):
            return
        existing_df = self.read()
        load_number = len(self._table.batches()) + 1
        new_texts = distinct_non_null(df, "text").join(existing_df, "text", "left_anti")
        new_entries, _ = number_rows(
            new_texts, "text_id", order=["text"], start=existing_df.count() + 1
        )
        self._table.append(
            batch_id, new_entries.withColumn("first_load", F.lit(load_number))
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``text_id``; a null text gets a null id.

        A text missing from the dictionary fails the job, so call ``extend`` first.
        """
        joined_df = skew_join(df, self.read().select("text", "text_id"), "text", "left")
        missing_text_error = F.raise_error(
            F.concat(F.lit("The dictionary lacks the text "), "text")
        )
        text_id = F.coalesce("text_id", F.when(F.isnotnull("text"), missing_text_error))
        return joined_df.withColumn("text_id", text_id).drop("text")

    def decode(self, df: DataFrame) -> DataFrame:
        """Replace ``text_id`` with ``text``."""
        return skew_join(
            df, self.read().select("text", "text_id"), "text_id", "left"
        ).drop("text_id")


def text_dictionary(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Assign ids to listed texts, then to search texts, and write the encoded searches.

    Returns the dictionary with each text's search count. A later run on the same
    ``output_root`` appends any changes as new loads.
    """
    listings, searches = read_tables(
        spark, data_dir, "staged_contains", "staged_requested"
    )
    root = resolve_output_folder(spark, output_root)
    dictionary = TextDictionary(root)
    dictionary.extend(listings, load="listings")
    dictionary.extend(searches, load="searches")
    encoded_searches = Warehouse(root).publish(
        ENCODED_SEARCHES_TABLE, dictionary.encode(searches)
    )
    text_counts = dictionary.read().join(
        count_searches(encoded_searches, "text_id"), "text_id", "left"
    )
    return text_counts.select(
        "text",
        "text_id",
        "first_load",
        null_to_zero("search_count").alias("search_count"),
    )
