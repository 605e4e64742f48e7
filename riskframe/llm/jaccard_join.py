"""An exact Jaccard self-join of word-shingle sets by vertical partitioning (Rong et al., 2017).

The global shingle order is split into *fragments* wherever the frequency reaches a power of four,
which splits every document into one *segment* per fragment. A pair's overlap is computed per
fragment, and the partial overlaps are then summed. No task sees two whole documents.

Only pairs that pass the prefix and positional filters (Xiao et al., 2008) are verified. The filters
produce no false negatives: the overlap of two sets is bounded by the shorter suffix starting at
their first common shingle. A hot shingle run or document has few rows on the other side of its
join, so adaptive query execution can split it; where both sides can be large, the join is salted.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, with_component_id
from riskframe.llm.corpus import deduplicate_by_id, materialize, text_or_empty
from riskframe.llm.shingles import shingle_runs
from riskframe.session import spread

HOLDERS_PER_SALT = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A text that is null or has no words has an empty set and matches nothing. Texts are never
    truncated. Rows are deduplicated by ``doc_id``, keeping the greatest text. Rows with a null id
    cannot be referenced in a pair and are dropped. Empty input produces empty results.
    """

    runs: DataFrame
    segments: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> JaccardJoin:
        """Order the shingles of ``docs`` and split each document into segments."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        runs = shingle_runs(spread(deduplicate_by_id(texts)), shingle_words)
        fragment = F.floor(F.log2("frequency") / 2).alias("fragment")
        weights = F.map_from_entries(F.collect_list(F.struct("run", "weight"))).alias(
            "weights"
        )
        segments = runs.filter("frequency > 0").groupBy("doc_id", fragment).agg(weights)
        return cls(
            runs,
            materialize(segments, "segments"),
            Fraction(threshold).limit_denominator(),
        )

    def groups(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id`` (the smallest connected id).

        The first pass compares documents with one representative per run, which connects a group of
        duplicates at linear cost. The second pass verifies every candidate pair still in different
        components. Only pairs that are already connected are skipped, so the components are exact.
        """
        prefixes = self._prefixes()
        components = connected_components(
            self._links(self._pairs_with_leaders(prefixes))
        )
        new_edges = self._links(
            self._pairs_apart(with_component_id(prefixes, "doc_id", components))
        )
        if not new_edges.isEmpty():
            components = connected_components(components.union(new_edges))
        sizes = self._documents().select("doc_id", F.col("size").alias("n_shingles"))
        return with_component_id(sizes, "doc_id", components)

    def pairs(self) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``class_id`` and all similar pairs of classes.

        ``class_id`` is the smallest id with the same shingle set. Each pair has ``left_id`` less
        than ``right_id``, and the ``overlap`` and ``union`` sizes. The pair count is quadratic in
        the size of a near-duplicate group; ``groups`` avoids that cost.
        """
        sets = self._shared().groupBy("doc_id", "size")
        sets = sets.agg(
            F.max("rest").alias("shared"), F.bit_xor(F.xxhash64("run")).alias("runs")
        )
        sets = materialize(sets.filter("shared = size"), "sets")
        classes = materialize(
            sets.groupBy("size", "runs").agg(F.min("doc_id").alias("root")), "classes"
        )
        duplicates = sets.join(classes, ["size", "runs"]).filter("doc_id != root")
        duplicates = materialize(
            duplicates.select(F.col("doc_id").alias("member"), "root"), "copies"
        )

        class_prefixes = with_component_id(self._prefixes(), "doc_id", duplicates)
        edges = self._measure(
            self._pairs_apart(class_prefixes.filter("doc_id = component_id"))
        )
        members = with_component_id(
            self._documents().select("doc_id"), "doc_id", duplicates
        )
        return members.withColumnRenamed("component_id", "class_id"), edges

    def _documents(self) -> DataFrame:
        return self.runs.filter("frequency = 0")

    def _shared(self) -> DataFrame:
        return self.runs.filter("frequency > 0")

    def _is_similar(self, overlap: Column, union: Column) -> Column:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _prefixes(self) -> DataFrame:
        """Apply the prefix filter, keeping runs that can be a similar pair's first common run.

        ``is_early`` marks the shorter prefix that applies to the smaller document of a pair.
        """
        suffix_size, size = F.col("rest"), F.col("size")
        prefixes = self._shared().filter(self._is_similar(suffix_size, size))
        return prefixes.select(
            "doc_id",
            "run",
            "commonness",
            self._is_similar(suffix_size, 2 * size - suffix_size).alias("is_early"),
            F.struct("doc_id", "size", "rest").alias("holder"),
        )

    def _pairs_with_leaders(self, prefixes: DataFrame) -> DataFrame:
        representative = F.max_by("holder", F.struct("commonness", "doc_id")).alias(
            "other"
        )
        representatives = materialize(
            prefixes.groupBy("run").agg(representative), "leaders"
        )
        return self._candidates(
            prefixes.join(representatives, "run").filter("doc_id != other.doc_id")
        )

    def _pairs_apart(self, prefixes: DataFrame) -> DataFrame:
        """Return cross-component candidates without self-joining a run's largest component."""
        prefixes = materialize(prefixes.drop("commonness"), "prefixes")
        component_counts = prefixes.groupBy("run", "component_id").count()
        run_stats = component_counts.groupBy("run").agg(
            F.count("*").alias("n_components"),
            F.max_by("component_id", F.struct("count", "component_id")).alias(
                "largest"
            ),
            F.ceil(F.sum("count") / HOLDERS_PER_SALT).alias("n_salts"),
        )
        postings = prefixes.join(
            materialize(run_stats.filter("n_components > 1"), "contested"), "run"
        )
        salt = F.pmod(F.xxhash64("doc_id"), "n_salts")
        postings = materialize(postings.withColumn("salt", salt), "holders")

        # At least one side of a pair must have is_early set, so other rows only probe those that do.
        target_flags = F.when(F.col("is_early"), F.lit([True, False])).otherwise(
            F.lit([True])
        )
        probes = (
            postings.filter("component_id != largest")
            .withColumn("is_early", F.explode(target_flags))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)))
            .selectExpr(
                "run", "is_early", "salt", "holder AS other", "component_id AS home"
            )
        )
        joined = postings.join(probes, ["run", "is_early", "salt"])
        return self._candidates(joined.filter("component_id != home"))

    def _candidates(self, joined: DataFrame) -> DataFrame:
        """Return the distinct (``holder``, ``other``) pairs that pass the positional filter."""
        total_size = F.col("holder.size") + F.col("other.size")
        max_overlap = F.least("holder.rest", "other.rest")
        pairs = joined.filter(
            self._is_similar(max_overlap, total_size - max_overlap)
        ).select(
            F.least("holder.doc_id", "other.doc_id").alias("left_id"),
            F.greatest("holder.doc_id", "other.doc_id").alias("right_id"),
            total_size.alias("sizes"),
        )
        return pairs.distinct()

    def _measure(self, pairs: DataFrame) -> DataFrame:
        """Sum overlaps across fragments and return the ``pairs`` that meet the threshold."""
        segment_pairs = pairs.join(
            self.segments.toDF("left_id", "fragment", "left"), "left_id"
        ).join(
            self.segments.toDF("right_id", "fragment", "right"),
            ["right_id", "fragment"],
        )
        common = F.map_zip_with(
            "left", "right", lambda _, a, b: F.when(a == b, a).otherwise(0)
        )
        partial = F.aggregate(
            F.map_values(common), F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        overlaps = segment_pairs.groupBy("left_id", "right_id", "sizes").agg(
            F.sum(partial).alias("overlap")
        )
        scored = overlaps.withColumn("union", F.col("sizes") - F.col("overlap")).drop(
            "sizes"
        )
        return scored.filter(self._is_similar(F.col("overlap"), F.col("union")))

    def _links(self, pairs: DataFrame) -> DataFrame:
        return materialize(self._measure(pairs).select("left_id", "right_id"), "links")
