"""Sparse matrices in compressed rows, with the few products that aligning tokens needs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[0], starts[0] + 1, ... (sizes[0] of them), then those of the next range, and so on."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def _order(keys: np.ndarray) -> np.ndarray | slice:
    """Sorts `keys`, which often are in order already."""
    return slice(None) if (keys[1:] >= keys[:-1]).all() else np.argsort(keys, kind="stable")


class Rows(NamedTuple):
    """Row i holds `values[starts[i]:starts[i + 1]]` in the columns of the same places; `width` columns in all."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def ones(cls, sizes: np.ndarray, columns: np.ndarray, width: int) -> Rows:
        """A matrix of ones: `sizes` gives the number of entries of each row."""
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        return cls(starts, columns, np.ones(len(columns), np.int64), width)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), self.sizes)

    def transposed(self) -> Rows:
        order = _order(self.columns)
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(starts, self.entry_rows()[order], self.values[order], len(self.starts) - 1)

    def times(self, other: Rows) -> Rows:
        """The product with `other`, row by row.

        Each entry of a row brings in a whole row of `other`, scaled; entries that
        meet in a column are then added.
        """
        sizes = other.sizes[self.columns]
        taken = ranges(other.starts[self.columns], sizes)
        place = np.repeat(self.entry_rows(), sizes) * other.width + other.columns[taken]
        values = np.repeat(self.values, sizes) * other.values[taken]
        order = _order(place)
        place, values = place[order], values[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        rows, columns = np.divmod(place[first], max(other.width, 1))
        starts = np.searchsorted(rows, np.arange(len(self.starts)))
        return Rows(starts, columns, np.add.reduceat(values, first) if len(first) else values, other.width)
