"""Track an anchor price that resets whenever the price deviates from it by a given fraction."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bands import band_changes
from tickloom.operators.series import Series


def anchor_changes(series: Series, threshold: float) -> DataFrame:
    """Return each series' first row and every row whose ``price`` deviates from the anchor by at least ``threshold``.

    Prices must be positive. Each returned row resets the anchor; ``anchor_price`` is the previous anchor, null for
    the first row.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")

    def exits_band(
        anchors: np.ndarray, rising: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        deviations = np.maximum(highs - anchors, anchors - lows)
        return (deviations >= threshold * anchors) & (deviations > 0)

    resets = band_changes(series.with_columns(opens=F.lit(True)), exits_band)
    return resets.withColumn("anchor_price", F.col("previous.price")).drop(
        "rising", "previous"
    )
