"""Hamming similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

The bits are split into partitions, each with a threshold ``t >= -1``, such that the sum of
``t + 1`` exceeds the maximum distance. Any fingerprint within that distance is then within the
threshold in at least one partition (Qin et al., 2018). Thresholds are chosen per fingerprint by
dynamic programming on estimated candidate counts, which avoids probing partitions where it falls
in a dense region. The estimates affect only performance, never the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import ceil, comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import might_contain_key
from tillhouse.llm.runtime import prepare_session
from tillhouse.operators.grouping import with_group_totals
from tillhouse.sources.folders import materialize

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_HISTOGRAM_BITS = 11
_FINGERPRINTS_AT_ONCE = 2048
_FINGERPRINTS_PER_TASK = 1 << 16
_POSTINGS_PER_BLOCK = 1 << 18
_CANDIDATES_AT_ONCE = 1 << 19


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as the Hamming similarity graph.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. Two are adjacent if
    at most ``max_distance`` bits differ. Each task reduces its edges to star graphs, so the edge
    count is linear in cluster size. Use three bit ``partitions`` for up to a billion fingerprints
    at distance three, and two beyond that. Buckets above ``tile_rows`` rows are split across tasks.
    """
    if not 2 <= partitions <= 64 or max_distance < 0:
        raise ValueError(
            "linking needs 2 to 64 partitions and a distance of at least 0"
        )
    spark = prepare_session(fingerprints.sparkSession)
    count = fingerprints.count()
    layout = spark.sparkContext.broadcast(
        _build_bit_partitions(fingerprints, count, partitions, max_distance)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), _FINGERPRINTS_AT_ONCE):
                yield from _generate_postings(
                    values[start : start + _FINGERPRINTS_AT_ONCE], layout.value
                )

    # Each fingerprint expands to dozens of postings, so partition by row count, not file size.
    repartitioned_df = fingerprints.repartition(
        count // _FINGERPRINTS_PER_TASK + 1, "fingerprint"
    )
    postings_df = repartitioned_df.mapInArrow(
        emit_postings, "key long, fingerprint long, is_probe boolean"
    )
    tiled_df = _tile_skewed_buckets(materialize(postings_df, "postings"), tile_rows)
    block = F.pmod(
        F.xxhash64("key"), F.lit(tiled_df.count() // _POSTINGS_PER_BLOCK + 1)
    )
    blocks = tiled_df.withColumn("block", block).groupBy("block")
    return blocks.applyInArrow(
        lambda table: _verify_candidates(table, max_distance), "a long, b long"
    )


def group_correlated_bits(correlation: np.ndarray, partitions: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each."""
    abs_corr = np.abs(correlation - np.diag(np.diag(correlation)))
    remaining, groups = list(range(len(abs_corr))), []
    for split in np.array_split(remaining, partitions):
        group = [
            remaining.pop(abs_corr[np.ix_(remaining, remaining)].sum(axis=1).argmax())
        ]
        while len(group) < len(split):
            group.append(
                remaining.pop(abs_corr[np.ix_(remaining, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds per partition and fingerprint that guarantee full recall.

    ``costs[p, t + 1, f]`` is the cost of threshold ``t`` in partition ``p`` for fingerprint ``f``,
    with ``t`` from -1 to the maximum distance. The budgets ``t + 1`` sum to that distance plus one.
    """
    n_partitions, n_budgets, count = costs.shape
    min_costs, choices = costs[0], np.zeros(costs.shape, np.int64)
    choices[0] = np.arange(n_budgets)[:, None]
    for partition in range(1, n_partitions):
        options = [
            costs[partition, : total + 1] + min_costs[total::-1]
            for total in range(n_budgets)
        ]
        choices[partition] = [option.argmin(axis=0) for option in options]
        min_costs = np.array([option.min(axis=0) for option in options])
    budgets = np.empty((n_partitions, count), np.int64)
    remaining = np.full(count, n_budgets - 1)
    for partition in reversed(range(n_partitions)):
        budgets[partition] = choices[partition, remaining, np.arange(count)]
        remaining -= budgets[partition]
    return budgets - 1


@dataclass(frozen=True)
class _BitPartition:
    """A subset of the fingerprint bits, split into chunks small enough for exact histograms.

    ``nearby[c][d, v]`` is the fraction of fingerprints whose chunk ``c`` is at Hamming distance
    ``d`` from ``v``.
    """

    chunks: list[np.ndarray]
    nearby: list[np.ndarray]
    population: int

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the candidate and probe cost of each threshold, assuming independent chunks."""
        n_distances = len(self.nearby[0])
        width = sum(map(len, self.chunks))
        probs = np.eye(n_distances, 1)
        for chunk, table in zip(self.chunks, self.nearby):
            chunk_probs = table[:, _project_bits(bits, chunk)]
            probs = np.array(
                [
                    (probs[: d + 1] * chunk_probs[d::-1]).sum(axis=0)
                    for d in range(n_distances)
                ]
            )
        n_probes = np.array(
            [[comb(width, distance)] for distance in range(n_distances)], float
        )
        cost_by_distance = self.population * probs + _PROBE_COST * n_probes
        return np.cumulative_sum(cost_by_distance, axis=0, include_initial=True)


def _build_bit_partitions(
    fingerprints: DataFrame, count: int, partitions: int, max_distance: int
) -> list[_BitPartition]:
    """Compute the bit partitions and their chunk histograms, both from all fingerprints."""

    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        return bits.T.astype(np.float64) @ bits

    joint_probs = _sum_over_batches(fingerprints, count_cooccurrences, (64, 64)) / max(
        count, 1
    )
    means = np.diag(joint_probs)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = (joint_probs - np.outer(means, means)) / np.outer(stddevs, stddevs)
    groups = group_correlated_bits(correlation, partitions)
    chunked = [
        np.array_split(group, ceil(len(groups[0]) / _HISTOGRAM_BITS))
        for group in groups
    ]
    n_bins = 1 << _HISTOGRAM_BITS

    def build_histograms(bits: np.ndarray) -> np.ndarray:
        chunk_values = (
            _project_bits(bits, chunk) for chunks in chunked for chunk in chunks
        )
        return np.array(
            [np.bincount(values, minlength=n_bins) for values in chunk_values]
        )

    freqs = _sum_over_batches(
        fingerprints, build_histograms, (partitions, len(chunked[0]), n_bins)
    ) / max(count, 1)
    return [
        _BitPartition(
            chunks,
            [_sum_histogram_by_distance(hist, max_distance) for hist in histograms],
            count,
        )
        for chunks, histograms in zip(chunked, freqs)
    ]


def _sum_over_batches(
    fingerprints: DataFrame,
    agg_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``agg_fn`` to each batch's bit matrix and sum the results into a ``shape`` array."""
    size = prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += agg_fn(_unpack_bits(batch["fingerprint"].to_numpy())).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "total": total[total != 0]}
        )

    partial_sums_df = fingerprints.mapInArrow(sum_partition, "cell long, total double")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["total"].to_numpy(), size
    ).reshape(shape)


def _sum_histogram_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a table where ``[d, v]`` sums the bins at Hamming distance exactly ``d`` from ``v``."""
    table = np.zeros((max_distance + 1, len(histogram)))
    values = np.arange(len(histogram))
    table[0] = histogram
    for bit in range(_HISTOGRAM_BITS):
        table[1:] += table[:-1, values ^ 1 << bit]
    return table


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8)).reshape(-1, 64)


def _project_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


@cache
def _build_flip_masks(width: int, distance: int) -> np.ndarray:
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), distance)
    ]
    return np.array(masks, np.int64)


def _generate_postings(
    fingerprints: np.ndarray, layout: list[_BitPartition]
) -> Iterator[pa.RecordBatch]:
    """Index each fingerprint in one bucket per partition and probe buckets within its thresholds."""

    def build_batch(
        keys: np.ndarray, values: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        flags = np.full(len(values), is_probe)
        return pa.record_batch(
            {"key": keys.ravel(), "fingerprint": values, "is_probe": flags}
        )

    bits = _unpack_bits(fingerprints)
    allocation = allocate_thresholds(
        np.array([partition.costs(bits) for partition in layout])
    )
    for partition_idx, (partition, thresholds) in enumerate(zip(layout, allocation)):
        positions = np.concatenate(partition.chunks)
        keys = partition_idx << 32 | _project_bits(bits, positions)
        yield build_batch(keys, fingerprints, False)
        for distance in range(thresholds.max() + 1):
            should_probe = thresholds >= distance
            masks = _build_flip_masks(len(positions), distance)
            yield build_batch(
                keys[should_probe, None] ^ masks,
                fingerprints[should_probe].repeat(len(masks)),
                True,
            )


def _tile_skewed_buckets(postings_df: DataFrame, tile_rows: int) -> DataFrame:
    """Salt skewed buckets into a grid of keys so each probe-entry pair shares exactly one tile."""
    counts_df = postings_df.groupBy("key").count()
    skewed_keys_df = materialize(
        counts_df.filter(F.col("count") > tile_rows), "crowded-buckets"
    )
    if skewed_keys_df.isEmpty():
        return postings_df
    is_skewed = might_contain_key(F.col("key"), skewed_keys_df)
    is_probe = F.col("is_probe")
    skewed_df = with_group_totals(
        postings_df.filter(is_skewed),
        ["key"],
        spread_by="fingerprint",
        probes=(F.sum, is_probe.cast("long")),
        entries=(F.sum, (~is_probe).cast("long")),
    ).filter("probes > 0 AND entries > 0")
    probe_splits, entry_splits = (
        F.ceil(F.col(side) / tile_rows) for side in ("probes", "entries")
    )
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(is_probe, probe_splits).otherwise(entry_splits),
    )
    other_salts = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_probe, entry_splits).otherwise(probe_splits) - 1,
    )
    tile = F.when(is_probe, F.array(salt, "other")).otherwise(F.array("other", salt))
    salted_df = skewed_df.withColumn("other", F.explode(other_salts)).withColumn(
        "key", F.xxhash64("key", tile)
    )
    return postings_df.filter(~is_skewed).union(salted_df.select(*postings_df.columns))


def _verify_candidates(postings: pa.Table, max_distance: int) -> pa.Table:
    """Join probes to index entries by key and reduce pairs within ``max_distance`` to star edges."""
    keys = postings["key"].to_numpy()
    values = postings["fingerprint"].to_numpy()
    is_probe = postings["is_probe"].to_numpy()
    order = np.argsort(keys[~is_probe])
    entry_keys = keys[~is_probe][order]
    entries = values[~is_probe][order]
    starts = np.searchsorted(entry_keys, keys[is_probe])
    sizes = np.searchsorted(entry_keys, keys[is_probe], "right") - starts
    probes = values[is_probe]
    edges = np.empty((2, 0), np.int64)
    for batch in arrays.slice_by_size(sizes, _CANDIDATES_AT_ONCE):
        a = probes[batch].repeat(sizes[batch])
        b = entries[arrays.concat_ranges(starts[batch], sizes[batch])]
        is_match = (a > b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
        edges = _to_star_edges(np.hstack([edges, [a[is_match], b[is_match]]]))
    return pa.table({"a": edges[0], "b": edges[1]})


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star graph rooted at its smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[parents]])[:, nodes != nodes[parents]]
