"""Mix sources to target weights by Poisson sampling, using only built-in Spark functions.

A source's sampling *rate* is the mean number of copies per document needed to reach its target
share of the mix. Each document's copy count comes from applying the inverse Poisson CDF with that
mean to a hash of the document. No ranking within a source is needed, so a dominant source does not
become a hot key, and task retries produce the same counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import random_fraction
from riskframe.llm.corpus import materialize, text_or_empty
from riskframe.operators.joins import lookup_join
from riskframe.session import task_slots

BYTES_PER_PARTITION = 128 << 20

# Tail probabilities beyond this many standard deviations are below a 53-bit sample's resolution.
_POISSON_TAIL_STDDEVS = 10


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``n_bytes`` of text, ``target_share`` and sampling ``rate`` for each ``source``.

    Shares are proportional to ``weights`` (0 for unlisted sources) or, by default, to each source's
    byte count raised to ``exponent``. They are normalised to sum to 1 over the sources with text.
    The expected size of the mix is ``epochs`` times the bytes in ``docs``. A null source is treated
    like any other, and a source with no text has rate 0.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.octet_length(text_or_empty())).alias("n_bytes")
    )
    raw_weight = (
        F.pow("n_bytes", F.lit(exponent))
        if weights is None
        else _lookup_source_weight(weights)
    )
    weight = F.when(F.col("n_bytes") > 0, raw_weight).otherwise(0.0)
    sizes = materialize(sizes.withColumn("weight", weight), "source-sizes")

    total_weight, total_bytes = sizes.agg(F.sum("weight"), F.sum("n_bytes")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (total_bytes or 0), "n_bytes"), F.lit(0.0)
    )
    return sizes.select(
        "source", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Resample ``docs`` and return the copies in a global random order across partitions.

    Returns the input row as the struct ``document``, its source's ``rate``, the sampled
    ``n_copies``, a 1-based ``copy_no`` and the sort key ``place``, from 0 to 1. Documents sampled
    zero times are dropped. Null and empty texts add no weight but are sampled at their source's
    rate. Rows with the same id and text get the same count. Empty input produces an empty mix.
    """
    (n_bytes,) = rates.agg(F.sum(F.col("n_bytes") * F.col("rate"))).first()
    n_partitions = max(
        task_slots(docs.sparkSession), math.ceil((n_bytes or 0) / BYTES_PER_PARTITION)
    )

    rows = docs.select(
        F.struct("*").alias("document"),
        _source_key().alias("source_key"),
        F.xxhash64("doc_id", "text").alias("identity"),
    )
    rows = lookup_join(
        rows, _build_poisson_cdfs(rates), ["source_key"], spread_by="identity"
    )
    random_value = random_fraction(seed, "mix-count", "identity")
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda prob: prob <= random_value)
    )
    copies = (
        rows.select("document", "rate", "identity", n_copies.alias("n_copies"))
        .filter("n_copies > 0")
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), "n_copies")))
        .withColumn("place", random_fraction(seed, "mix-order", "identity", "copy_no"))
        .drop("identity")
    )
    # The sort key is uniform, so equal-width ranges give balanced partitions without sampling.
    partition_id = (F.col("place") * n_partitions).cast("int")
    return copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "place"
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    keys = F.lit(["" if source is None else f"={source}" for source in weights])
    values = F.lit([float(weight) for weight in weights.values()])
    weight_map = F.map_from_arrays(
        keys.cast("array<string>"), values.cast("array<double>")
    )
    return F.coalesce(F.try_element_at(weight_map, _source_key()), F.lit(0.0))


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Return each source's Poisson CDF as the array ``cumulative``, starting at count ``fewest``.

    Probabilities are computed from the ratio of consecutive terms, rate / count, and normalised to
    sum to 1. This stays accurate for rates where exp(-rate) underflows.
    """
    rate = F.col("rate")
    half_width = _POISSON_TAIL_STDDEVS * (F.sqrt(rate) + 1)
    counts = rates.filter(rate > 0).select(
        _source_key().alias("source_key"),
        "rate",
        F.greatest(F.floor(rate - half_width), F.lit(0)).alias("fewest"),
    )
    counts = counts.withColumn(
        "count", F.explode(F.sequence("fewest", F.ceil(rate + half_width)))
    )

    source_window = Window.partitionBy("source_key")
    running_window = source_window.orderBy("count")
    log_ratio = F.when(
        F.col("count") > F.col("fewest"), F.log(rate / F.col("count"))
    ).otherwise(0.0)
    odds = counts.withColumn("odds", F.exp(F.sum(log_ratio).over(running_window)))
    probs = odds.withColumn(
        "chance", F.sum("odds").over(running_window) / F.sum("odds").over(source_window)
    )
    cdfs = probs.groupBy("source_key", "rate", "fewest").agg(
        F.sort_array(F.collect_list("chance")).alias("cumulative")
    )
    return materialize(cdfs, "poisson")
