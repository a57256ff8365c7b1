"""Vectorized search of price arrays for the first exit from each of many bands."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Takes the bands' anchor prices, whether each was reached by a rise, and the min and max of a range of later prices.
# Returns whether any price in that range is outside the band. A price of 0 must be outside every band.
BandExitPredicate = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray
]

# Unscaled decimal values up to this limit can be multiplied by a small factor without overflowing 64 bits.
_MAX_EXACT_UNITS = 2**53


def price_values(prices: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert positive prices to NumPy values that compare exactly. Decimals become unscaled integers."""
    prices = prices.combine_chunks() if isinstance(prices, pa.ChunkedArray) else prices
    if not pa.types.is_decimal(prices.type):
        return prices.to_numpy()
    words = np.frombuffer(
        prices.buffers()[1] or b"", np.uint64, 2 * len(prices), 16 * prices.offset
    )
    low, high = words[::2], words[1::2]
    if high.any() or (low > _MAX_EXACT_UNITS).any():
        return high.astype(object) * 2**64 + low.astype(object)
    return low.astype(np.int64)


class RangeTree:
    """A segment tree of minimum and maximum prices."""

    def __init__(
        self, lows: np.ndarray, highs: np.ndarray, exits_band: BandExitPredicate
    ):
        self._size = 1 << len(lows).bit_length()
        self._leaves = exits_band
        self._lows, self._highs = np.zeros(
            (2, 2 * self._size), np.result_type(lows, highs)
        )
        for tree, values, merge in (
            (self._lows, lows, np.minimum),
            (self._highs, highs, np.maximum),
        ):
            tree[self._size : self._size + len(values)] = values
            level = self._size
            while level := level // 2:
                tree[level : 2 * level] = merge(
                    tree[2 * level : 4 * level : 2], tree[2 * level + 1 : 4 * level : 2]
                )

    def first_outside(
        self, starts: np.ndarray, prices: np.ndarray, rising: np.ndarray
    ) -> np.ndarray:
        """Return each band's first exit index at or after its start, or the array length if there is none."""

        def has_exit(bands: np.ndarray) -> np.ndarray:
            return self._leaves(
                prices[bands],
                rising[bands],
                self._lows[nodes[bands]],
                self._highs[nodes[bands]],
            )

        nodes = starts + self._size
        pending = np.arange(len(starts))
        while len(pending := pending[~has_exit(pending)]):
            next_nodes = nodes[pending] + 1
            nodes[pending] = next_nodes >> (1 - next_nodes % 2)
        pending = np.arange(len(starts))
        while len(pending := pending[nodes[pending] < self._size]):
            nodes[pending] *= 2
            nodes[pending] += ~has_exit(pending)
        return nodes - self._size


class BandPaths:
    """The graph of band-to-band state transitions over the ordered prices of one or more series.

    ``ends`` holds the exclusive end index of each row's series. A state is encoded as twice the index of the row that
    set the band, plus 1 if the price rose to it.
    """

    def __init__(
        self, prices: np.ndarray, ends: np.ndarray, exits_band: BandExitPredicate
    ):
        self._prices = prices
        self._ends = ends
        self._tree = RangeTree(prices, prices, exits_band)
        states = np.arange(2 * len(prices))
        next_states = self.entered(states // 2, prices[states // 2], states % 2 == 1)
        self._next = np.where(next_states < 0, states, next_states)

    def entered(
        self, starts: np.ndarray, prices: np.ndarray, rising: np.ndarray
    ) -> np.ndarray:
        """Return the next state for each band active just before its start index, or -1 if it is never exited."""
        exits = self._tree.first_outside(starts, prices, rising)
        return np.where(
            exits < self._ends[starts],
            2 * exits + (self._prices.take(exits, mode="clip") > prices),
            -1,
        )

    def last(self, states: np.ndarray) -> np.ndarray:
        """Return the final state reached from each of ``states``."""
        jumps = self._next
        while (jumps[states] != states).any():
            states, jumps = jumps[states], jumps[jumps]
        return states

    def passed(self, states: np.ndarray) -> np.ndarray:
        """Return all states on the paths starting at ``states``, in ascending order."""
        jumps = self._next
        visited = np.zeros(len(self._next), bool)
        while not visited[states].all():
            visited[states] = True
            states, jumps = jumps[visited], jumps[jumps]
        return np.flatnonzero(visited)
