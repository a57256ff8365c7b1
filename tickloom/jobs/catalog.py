"""Load and update the stored symbol catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.catalog import LISTING_COLUMNS
from tickloom.sources.captures import SCHEMAS
from tickloom.sources.table import TableLayout, Table

# Listings from the initial load have a null effective_at and update_id, so any update supersedes them.
LISTINGS_LAYOUT = TableLayout(
    SCHEMAS["symbol_updates"], key=["symbol"], version=["effective_at", "update_id"]
)
QUARANTINED_UPDATES_LAYOUT = TableLayout(
    SCHEMAS["symbol_updates"], key=["update_id"], version=["update_id"]
)


class StoredCatalog:
    """Symbol catalog with listings at ``path/listings`` and quarantined invalid updates at ``path/set_aside``."""

    def __init__(self, spark: SparkSession, path: str):
        self.listings = Table.create(spark, f"{path}/listings", LISTINGS_LAYOUT)
        self.set_aside = Table.create(
            spark, f"{path}/set_aside", QUARANTINED_UPDATES_LAYOUT
        )

    def read(self) -> DataFrame:
        return self.listings.read().select("symbol", *LISTING_COLUMNS)

    def load(self, catalog: DataFrame) -> None:
        """Load an initial catalog snapshot without overwriting any applied updates."""
        null_version = {
            "update_id": F.lit(None).cast("bigint"),
            "effective_at": F.lit(None).cast("timestamp_ntz"),
        }
        self.listings.merge(catalog.withColumns(null_version))

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Upsert listing updates, which may be duplicated or out of order.

        Returns the listings with an ``outcome``: 'inserted', 'updated' or 'unchanged'.
        """
        listing = F.struct(*LISTING_COLUMNS)
        previous = self.read().select("symbol", listing.alias("before"))
        is_valid = F.col("symbol").isNotNull() & F.col("effective_at").isNotNull()
        self.set_aside.write(updates.where(~is_valid))
        self.listings.merge(updates.where(is_valid))
        outcome = (
            F.when(F.col("before").isNull(), "inserted")
            .when(listing.eqNullSafe(F.col("before")), "unchanged")
            .otherwise("updated")
        )
        return (
            self.read()
            .join(previous, "symbol", "left")
            .withColumn("outcome", outcome)
            .drop("before")
        )
