"""Live views maintained incrementally from the trade log, each stored in its own directory."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.streaming.activity import HeavySymbols, TradingBursts
from tickloom.streaming.cleaning import DistinctTrades
from tickloom.streaming.live import LiveBars, PriceAlerts, PriceBoard, RunningTotals
from tickloom.streaming.moving import MovingTotals
from tickloom.streaming.retention import RetainedTrades
from tickloom.streaming.runner import Run
from tickloom.streaming.sliding import SlidingBars


class LiveView(Protocol):
    def start(self, log: DataFrame, run: Run) -> StreamingQuery:
        """Start a query that keeps the view up to date from the trade log stream."""

    def read(self) -> DataFrame:
        """Return the current contents of the view."""


# Views that require only a session and a path, keyed by CLI name.
VIEWS = {
    "alerts": PriceAlerts,
    "bars": LiveBars,
    "bursts": TradingBursts,
    "distinct-trades": DistinctTrades,
    "heavy-symbols": HeavySymbols,
    "moving-totals": MovingTotals,
    "prices": PriceBoard,
    "retained-trades": RetainedTrades,
    "running-totals": RunningTotals,
    "sliding-bars": SlidingBars,
}
