"""Distributed nearest-neighbour search over points with missing values.

``index`` implements the indexed Spark search, and ``scan`` handles small numbers of requests.
``box_tree`` and ``block_search`` contain the routines they run inside Spark tasks.
"""

from riskframe.neighbours.index import APPROXIMATE_REACH, EXACT_REACH, NeighbourIndex

__all__ = ["APPROXIMATE_REACH", "EXACT_REACH", "NeighbourIndex"]
