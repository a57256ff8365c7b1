"""Publish dashboard snapshots as Parquet files that a front end can paginate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.dashboard import (
    PRICE_VALUE_COLUMNS,
    Selection,
    select_bar_points,
    format_metrics,
    symbol_overview,
)
from tickloom.operators.keyed import UpsertSpec
from tickloom.sources.commits import CommitLog


class Dashboard:
    """The latest dashboard snapshot at ``path``, as three datasets: 'prices', 'bars' and 'overview' (key metrics)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CommitLog(spark, path)

    def locations(self) -> dict[str, str]:
        """Return the Parquet path of each dataset in the latest snapshot."""
        return {
            folder.partition("-")[0]: self.log.locate(folder)
            for folder in self.log.latest().folders
        }

    def read(self) -> dict[str, DataFrame]:
        return {
            dataset: self.spark.read.parquet(path)
            for dataset, path in self.locations().items()
        }

    def refresh(
        self, raw: DataFrame, bars: DataFrame, selection: Selection = Selection()
    ) -> DataFrame:
        """Atomically replace all three datasets, covering the selected symbols with raw rows. Returns the overview."""
        previous_folders = self.log.latest().folders
        new_folders = []

        def stage_dataset(dataset: str, df: DataFrame) -> DataFrame:
            new_folders.append(self.log.new_folder(dataset))
            path = self.log.locate(new_folders[-1])
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        prices = stage_dataset(
            "prices", _sorted_prices(raw.where(F.col("symbol") != ""), selection)
        )
        bar_points = select_bar_points(bars, selection).join(
            prices.select("symbol").distinct(), "symbol", "left_semi"
        )
        overview = symbol_overview(
            prices, stage_dataset("bars", bar_points.orderBy("symbol", "window_start"))
        )
        staged_overview = stage_dataset(
            "overview", overview.select("*", *format_metrics())
        )
        self.log.commit(new_folders, replace=previous_folders)
        return staged_overview.select(*overview.columns)


def _sorted_prices(raw: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected rows of the raw table or deduplicated trade log, sorted by symbol and event time."""
    key = ["symbol", "event_time"]
    selected = raw.where(selection.covers("event_time"))
    if "write_id" not in raw.columns:
        return selected.select(*key, *PRICE_VALUE_COLUMNS).orderBy(*key)
    upsert = UpsertSpec(key, ["write_id"])
    return upsert.settle_in_order(upsert.settle_hot_keys(selected)).select(
        *key, *PRICE_VALUE_COLUMNS
    )
