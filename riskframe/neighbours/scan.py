"""Exact nearest-neighbour search for small request sets, using one scan and no donor shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.arrays import to_matrix
from riskframe.neighbours.answers import (
    merge_nearest,
    build_neighbour_lists,
    neighbours_type,
)
from riskframe.neighbours.block_search import BlockSearch, Requests
from riskframe.neighbours.index import EXACT_REACH

# All requests are sent to every task. Above this limit, prefer an index.
MAX_SCAN_REQUESTS = 16_384


def scan_nearest(
    requests: DataFrame, donors: DataFrame, width: int, k: int
) -> DataFrame:
    """Return the same results as ``NeighbourIndex.search``, omitting requests with no matches."""
    group_hash = F.xxhash64("group").alias("group")
    request_table = requests.select("key", "slot", group_hash, "point").toArrow()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = to_matrix(request_table["point"], width)
        slots = request_table["slot"].to_numpy()
        groups = request_table["group"].to_numpy()
        radii = np.full(len(request_table), np.inf)
        for batch in map(pa.table, batches):
            donor_groups = batch["group"].to_numpy()
            for group in np.intersect1d(groups, donor_groups):
                rows = np.flatnonzero(groups == group)
                block = batch.filter(donor_groups == group)
                group_requests = Requests(points[rows], slots[rows], radii[rows])
                keys = block["key"].to_numpy()
                candidates = to_matrix(block["point"], width)
                search = BlockSearch(group_requests, keys, candidates, k).run(
                    EXACT_REACH
                )
                radii[rows] = search.radii
                results = request_table.select(["key", "slot"]).take(rows)
                results = results.append_column(
                    "neighbours", build_neighbour_lists(search, block)
                )
                yield from results.filter(search.is_found[:, 0]).to_batches()

    schema = f"key {dict(requests.dtypes)['key']}, slot int, neighbours {neighbours_type(donors)}"
    return merge_nearest(
        donors.select("key", group_hash, "point").mapInArrow(scan, schema), k
    )
