"""The donors that tasks find for requests, and the nearest of them over all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.arrays import to_lists
from riskframe.neighbours.block_search import BlockSearch
from riskframe.operators.rows import first_per_key
from riskframe.session import task_count, task_slots


def neighbours_type(donors: DataFrame) -> str:
    """The SQL type of a list of neighbours among ``donors``."""
    types = dict(donors.dtypes)
    tag = f", tag: {types['tag']}" if "tag" in types else ""
    return f"array<struct<distance: double, donor: {types['key']}, value: double{tag}>>"


def build_neighbour_lists(search: BlockSearch, offered: pa.Table) -> pa.ListArray:
    """What a finished search of the ``offered`` donors found for each request, nearest first."""
    rows, places = np.nonzero(search.is_found)
    donors = search.donor[rows, places]
    fields = {
        "distance": search.distance[rows, places],
        "donor": pa.array(search.keys).take(donors),
        "value": search.points[donors, search.requests.needs[rows]],
    }
    if "tag" in offered.column_names:
        fields["tag"] = offered["tag"].combine_chunks().take(search.by_key[donors])
    neighbours = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_lists(neighbours, np.bincount(rows, minlength=len(search.donor)))


def merge_nearest(found: DataFrame, k: int) -> DataFrame:
    """Each request's ``k`` nearest, which lie in the ``k`` non-empty lists that begin nearest."""
    n_tasks = task_count(found)
    is_large = n_tasks > task_slots(found.sparkSession)
    by_key = found.repartition(n_tasks, "key") if is_large else found.repartition("key")
    leading = first_per_key(by_key, ["key", "slot"], ["neighbours"], k + 1)
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k)
    return leading.groupBy("key", "slot").agg(nearest.alias("neighbours"))
