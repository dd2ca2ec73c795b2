"""Pairing the rows of a small cost matrix with its columns at the least total cost."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf


def least_cost_pairs(costs: Sequence[Sequence[float]]) -> list[int]:
    """The column paired with each row, every column at most once; there must not be more rows than columns.

    Rows are added one by one, each along the shortest path of exchanges. Prices on rows and columns keep all reduced
    costs at zero or more, so the paths stay shortest (the Hungarian method).
    """
    columns = len(costs[0]) if costs else 0
    row_price, column_price = [0.0] * len(costs), [0.0] * columns
    owner: list[int | None] = [None] * columns
    for new in range(len(costs)):
        distance, previous, settled = [inf] * columns, [None] * columns, []
        row, column, length = new, None, 0.0
        while row is not None:
            for j in range(columns):
                if j not in settled:
                    through = length + costs[row][j] - row_price[row] - column_price[j]
                    if through < distance[j]:
                        distance[j], previous[j] = through, column
            column = min((j for j in range(columns) if j not in settled), key=distance.__getitem__)
            length = distance[column]
            settled.append(column)
            row = owner[column]
        row_price[new] += length
        for j in settled[:-1]:
            row_price[owner[j]] += length - distance[j]
            column_price[j] -= length - distance[j]
        while column is not None:
            owner[column] = new if previous[column] is None else owner[previous[column]]
            column = previous[column]
    return [owner.index(i) for i in range(len(costs))]
