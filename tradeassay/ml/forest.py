"""A random forest trained from per-bin class histograms over all rows.

Spark caches the rows as blocks of small integers. One job grows a level of all trees: tasks build
partial histograms, these are summed by tree, and only the chosen splits are collected. Only the
smaller of two siblings is counted; the other's histogram is derived by subtraction from the parent.

The algorithm follows MLlib's ``RandomForestClassifier``: a Poisson bootstrap, a random subset of
sqrt(n) features per node, Gini impurity, and pruning of leaves that predict the same label. MLlib
caches a sample count and a node ID per row and tree, which is too much for tens of millions of
rows. Here both are recomputed at each level, so sampling uses NumPy's RNG rather than MLlib's.
"""

import json
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id

from tradeassay.ml.workers import tune_worker_memory

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree is an array of nodes. Rows go to ``child`` if their ``feature`` bin is at most ``left``,
# and to ``child + 1`` otherwise. A leaf is its own child, and no bin exceeds its ``left``.
_NODE_DTYPE = np.dtype(
    [(name, np.int32) for name in ("level", "feature", "left", "child")]
    + [(name, np.float64) for name in ("share", "gain")]
)
_LEAF_BIN_SENTINEL = np.iinfo(np.int32).max
# Small enough for a block's working arrays to fit in the CPU cache.
_ROWS_PER_BLOCK = 2**16
_PARTITIONS_PER_TASK = 64
# The top levels have so few nodes that evaluating each split on all rows beats per-row lookups.
_MASKED_LEVELS = 5
# Nodes with more bins than this in total, as with very many levels, are split across searches.
_BINS_PER_SEARCH = 2**20
# A task holds counts for about this many bins at once, and rescans its blocks for the rest.
_BINS_PER_SWEEP = 2**22
# Maximum number of split bitmasks cached for one block, at 8 KB each.
_SPLIT_MASK_CACHE_SIZE = 4096
# Skipping a leaf pays off if it holds this fraction of all rows, estimated from every nth row.
_SHARE_WORTH_SKIPPING, _ROWS_PER_PROBE = 0.004, 16
# Lookup table from a 16-bit random draw to a row's bootstrap count: Poisson with a mean of 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNTS = _POISSON_CDF.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_MIN_IN_BAG_DRAW = int(np.count_nonzero(_BOOTSTRAP_COUNTS == 0))
_ROUNDING_TOLERANCE = 1e-12
_COUNTED, _INHERITED = 0, 1


@dataclass(frozen=True)
class RandomForest:
    """A tree ensemble averaging leaf probabilities of label 1, with features binned by ``cuts``."""

    cuts: list[np.ndarray]
    trees: list[np.ndarray]

    def chance(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability of label 1. Features must be non-null."""

        @arrow_udf("double")
        def forest_probability(*columns: pa.Array) -> pa.Array:
            bins = _bin_features([column.to_numpy() for column in columns], self.cuts)
            rows = np.arange(len(bins[0]))
            prob_sums = np.zeros(len(bins[0]))
            for tree in self.trees:
                prob_sums += tree["share"].take(_TreeRouter(tree).leaves(bins, rows))
            return pa.array(prob_sums / len(self.trees))

        return forest_probability(*features)

    def importances(self) -> list[float]:
        """Return each feature's fraction of the impurity decrease, weighting all trees equally."""
        gains = [
            np.bincount(tree["feature"], tree["gain"], len(self.cuts))
            for tree in self.trees
        ]
        scores = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
        return (scores / (scores.sum() or 1)).tolist()

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps([self.cuts, self.trees], default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "RandomForest":
        """Deserialize a model from the output of ``to_json``."""
        cuts, trees = json.loads(text)
        return cls(
            list(map(np.array, cuts)),
            [np.array(list(map(tuple, x)), _NODE_DTYPE) for x in trees],
        )


def grow_forest(
    rows: DataFrame,
    cuts: Mapping[str, np.ndarray],
    *,
    trees: int,
    depth: int,
    min_leaf_rows: int,
    weights: tuple[float, float],
    seed: int,
    core_share: float = 1.0,
) -> RandomForest:
    """Train a random forest to predict the 0/1 ``label`` from the feature columns in ``cuts``.

    Each tree's bootstrap sample depends on partitioning and row order, so both must be
    deterministic, and one partition must fit in a task's memory. ``weights`` are the class weights
    for labels 0 and 1. ``core_share`` is the fraction of the cluster's cores used for aggregation.
    """
    if trees < 1 or depth < 0 or min_leaf_rows < 1:
        raise ValueError(
            f"Cannot grow a forest with {trees=}, {depth=} and {min_leaf_rows=}."
        )
    widths = np.array([len(thresholds) + 1 for thresholds in cuts.values()])
    max_features = len(cuts) if trees == 1 else math.ceil(math.sqrt(len(cuts)))
    grower = _TreeGrower(
        widths, max_features, depth, min_leaf_rows, np.array(weights), seed % 2**64
    )
    forest = [np.array([_make_leaf(0, 0, 0.0)], _NODE_DTYPE) for _ in range(trees)]
    blocks = _build_blocks(rows, cuts, core_share).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    searches, histograms = grower.roots(forest), None
    try:
        while searches:
            counts = blocks.mapPartitions(partial(grower.counts, searches))
            if histograms is not None:
                # Parent histograms are re-aggregated from the previous level's shuffle output.
                parent_refs = [(search.source, search.parents) for search in searches]
                counts = counts.union(
                    histograms.flatMap(partial(_propagate_parent_counts, parent_refs))
                )
            grouped = counts.groupByKey(min(blocks.getNumPartitions(), len(searches)))
            histograms = grouped.map(partial(_tally, searches))
            if not (
                splits := histograms.map(
                    partial(grower.splits, searches)
                ).collectAsMap()
            ):
                break
            for idx, search in enumerate(searches):
                forest[search.number] = _apply_splits(
                    forest[search.number], search.nodes, splits[idx]
                )
            searches = list(grower.next_searches(forest, searches, splits))
    finally:
        blocks.unpersist()
    return RandomForest(list(cuts.values()), list(map(_prune_tree, forest)))


def _build_blocks(
    rows: DataFrame, cuts: Mapping[str, np.ndarray], core_share: float
) -> RDD:
    """Pack the rows into an RDD of (unique block ID, bins, labels) tuples."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        partition, labels, *columns = (
            x.to_numpy() for x in pa.Table.from_batches(buffered).columns
        )
        if not all(np.isfinite(column).all() for column in columns):
            raise ValueError(
                "The features of training rows must not be NaN or infinite."
            )
        bins = _bin_features(columns, list(cuts.values()))
        labels = labels.astype(np.uint8)
        for start in range(0, len(labels), _ROWS_PER_BLOCK):
            row_slice = slice(start, start + _ROWS_PER_BLOCK)
            block = (
                (int(partition[0]), start),
                bins[:, row_slice].copy(),
                labels[row_slice],
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    train_df = rows.select(spark_partition_id(), "label", *cuts)
    packed = train_df.mapInArrow(pack, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    cores = max(int(core_share * packed.context.defaultParallelism), 1)
    waves = math.ceil(packed.getNumPartitions() / (cores * _PARTITIONS_PER_TASK))
    return packed.coalesce(cores * waves)


def _bin_features(features: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of bin indices with shape (features, rows)."""
    bins = [
        edges.searchsorted(values) for values, edges in zip(features, cuts, strict=True)
    ]
    return np.array(bins, np.min_scalar_type(max(map(len, cuts))))


def _sample(
    size: int, *key: int, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's in-bag row indices and bootstrap counts, deterministic for a given ``key``.

    If the bitmask ``among`` is given, rows whose bit is unset are excluded.
    """
    draws = np.random.PCG64(key).random_raw(math.ceil(size / 4)).view(np.uint16)[:size]
    in_bag = draws >= _MIN_IN_BAG_DRAW
    if among is not None:
        in_bag &= np.unpackbits(among, count=size).view(bool)
    rows = np.flatnonzero(in_bag)
    return rows, _BOOTSTRAP_COUNTS.take(
        draws.take(rows, mode="wrap"), mode="wrap"
    ).astype(np.uint32)


def _make_leaf(place: int, level: int, prob: float) -> tuple:
    return level, 0, _LEAF_BIN_SENTINEL, place, prob, 0.0


def _sibling_pair_id(nodes: np.ndarray) -> np.ndarray:
    """Return an ID for each node that is shared only with its sibling."""
    return (nodes + 1) // 2


def _apply_splits(
    tree: np.ndarray, nodes: np.ndarray, splits: list[tuple]
) -> np.ndarray:
    """Copy the tree, set the probabilities of ``nodes`` and add two leaves under each split."""
    tree, leaves = tree.copy(), []
    level = int(tree["level"][nodes[0]])
    for node, (prob, gain, feature, left, child_probs, _) in zip(
        nodes, splits, strict=True
    ):
        tree[node] = (
            level,
            feature,
            left,
            len(tree) + len(leaves) if child_probs else node,
            prob,
            gain,
        )
        for child_prob in child_probs:
            leaves.append(_make_leaf(len(tree) + len(leaves), level + 1, child_prob))
    return np.append(tree, np.array(leaves, _NODE_DTYPE))


def _prune_tree(tree: np.ndarray) -> np.ndarray:
    """Return a copy of the tree without the splits whose leaves all predict the same label."""
    tree = tree.copy()
    for node in np.flatnonzero(tree["gain"])[::-1]:
        left, right = tree[tree["child"][node] :][:2]
        both_leaves = not left["gain"] and not right["gain"]
        if both_leaves and (left["share"] > 0.5) == (right["share"] > 0.5):
            tree[node] = _make_leaf(node, tree["level"][node], tree["share"][node])
    return tree


def _compress_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compress counts for the shuffle into a bitmask of nonzero cells and their values."""
    nonzero = counts.ravel() > 0
    return np.packbits(nonzero), counts.compress(nonzero).astype(
        np.min_scalar_type(counts.max())
    )


def _propagate_parent_counts(heirs: Sequence[tuple], tallied: tuple) -> Iterator[tuple]:
    """Yield the parent counts from a search's histogram for each of its child searches."""
    for search_idx, (source, parents) in enumerate(heirs):
        if source == tallied[0]:
            yield search_idx, (_INHERITED, *_compress_counts(tallied[1][parents]))


def _tally(searches: Sequence["_Search"], grouped: tuple) -> tuple[int, np.ndarray]:
    """Merge a search's partial counts into one histogram by node, label and feature bin."""
    search_idx, partials = grouped
    nodes = searches[search_idx].nodes
    counted = searches[search_idx].counted
    sums = np.zeros((2, 2 * searches[search_idx].bins), np.int64)
    for kind, nonzero_mask, counts in partials:
        cells = np.flatnonzero(np.unpackbits(nonzero_mask).view(bool))
        np.add.at(sums[kind], cells, counts.astype(np.int64))
    sums[_INHERITED] -= sums[_COUNTED]
    kinds = np.where(np.isin(nodes, counted), _COUNTED, _INHERITED)
    pairs = _sibling_pair_id(counted).searchsorted(_sibling_pair_id(nodes))
    return search_idx, sums.reshape(2, len(counted), 2, -1)[kinds, pairs]


class _TreeRouter:
    """A tree's splits, laid out for vectorized traversal."""

    def __init__(self, tree: np.ndarray):
        self.depth = tree["level"][-1]
        self.top = tree[: 2 << _MASKED_LEVELS].tolist()
        self.feature = tree["feature"].astype(np.int64)
        # Adding a bin above ``left`` overflows the lower 32 bits and increments the child index.
        self.onward = ((tree["child"].astype(np.int64) + 1) << 32) - 1 - tree["left"]

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. ``rows`` must be in ascending order."""
        masked_levels = _MASKED_LEVELS if len(rows) == bins.shape[1] else 0
        nodes = np.full(
            len(rows), self._below(0, bins) if masked_levels else 0, np.int64
        )
        offsets = self.feature * bins.shape[1]
        for _ in range(masked_levels, self.depth):
            values = _gather_bins(bins, offsets, nodes, rows)
            nodes = self.onward.take(nodes, mode="wrap")
            nodes += values
            nodes >>= 32
        return nodes

    def _below(self, node: int, bins: np.ndarray) -> np.ndarray:
        """Route all rows from ``node`` through the top levels and return the nodes they reach."""
        level, feature, threshold, child, *_ = self.top[node]
        if child == node or level == _MASKED_LEVELS:
            return np.uint8(node)
        left = self._below(child, bins)
        right = self._below(child + 1, bins)
        # The difference may wrap around, and the sum wraps back. ``np.where`` would branch.
        return left + (bins[feature] > threshold).view(np.uint8) * np.subtract(
            right, left
        )


def _gather_bins(
    bins: np.ndarray, offsets: np.ndarray, keys: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Gather each row's bin from the flattened matrix, using the feature offset for its key."""
    indices = offsets.take(keys, mode="wrap")
    indices += rows
    return bins.take(indices, mode="wrap")


def _find_leaf_paths(tree: list[tuple], leaves: set[int], node: int = 0) -> list[tuple]:
    """Return the paths from ``node`` to ``leaves`` as nested (branch, subpaths) pairs."""
    _, feature, left, child, *_ = tree[node]
    return [
        ((feature, left, side), subpaths)
        for side in ((0, 1) if child != node else ())
        if (subpaths := _find_leaf_paths(tree, leaves, child + side))
        or child + side in leaves
    ]


def _make_split_mask_fn(bins: np.ndarray) -> Callable[[int, int, int], np.ndarray]:
    """Return a memoized function that computes the bitmask of rows on one side of a split."""

    @lru_cache(_SPLIT_MASK_CACHE_SIZE)
    def mask_above(
        feature: int, threshold: int, low_nibble: bool = False
    ) -> np.ndarray:
        return np.packbits(
            (bins[feature] & 0xF if low_nibble else bins[feature]) > threshold
        )

    @lru_cache(_SPLIT_MASK_CACHE_SIZE)
    def get_split_mask(feature: int, left: int, side: int) -> np.ndarray:
        # Comparing the low nibble separately lets all splits reuse a few cached masks.
        right = mask_above(feature, (left & ~0xF) - 1) & mask_above(
            feature, left & 0xF, True
        )
        right |= mask_above(feature, left | 0xF)
        return right if side else ~right

    return get_split_mask


def _compute_path_mask(
    paths: list[tuple], mask_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Return a bitmask of the rows that follow any of ``paths`` to its leaf."""
    masks = [
        (
            mask_fn(*branch) & _compute_path_mask(subpaths, mask_fn)
            if subpaths
            else mask_fn(*branch)
        )
        for branch, subpaths in paths
    ]
    return masks[0] | masks[1] if len(masks) > 1 else masks[0]


@dataclass(frozen=True)
class _Search:
    """A split search over leaves of tree ``number``, each with a row of candidate ``features``.

    Each of the ``nodes`` is either in ``counted`` or the sibling of a leaf that is. ``bins`` is the
    counted leaves' total bin count, and ``parents`` indexes their parents within the previous
    level's search ``source``.
    """

    number: int
    tree: np.ndarray
    nodes: np.ndarray
    features: np.ndarray
    counted: np.ndarray
    bins: int
    source: int | None = None
    parents: np.ndarray | None = None


class _HistogramBuilder:
    """Accumulates ``counts`` of a tree's bootstrap sample by counted leaf, label and feature bin."""

    def __init__(
        self, search: _Search, widths: np.ndarray, seed: int, some_bins: np.ndarray
    ):
        self.key = (seed, 1, search.number)
        self.routes = _TreeRouter(search.tree)
        probes = self.routes.leaves(
            some_bins, np.arange(0, some_bins.shape[1], _ROWS_PER_PROBE)
        )
        large_leaves = np.flatnonzero(
            np.bincount(probes) >= _SHARE_WORTH_SKIPPING * len(probes)
        )
        self.skipped = _find_leaf_paths(
            search.tree.tolist(), {*large_leaves.tolist()} - {*search.counted.tolist()}
        )
        self.starts = (widths.cumsum() - widths).tolist()
        self.width = np.int64(widths.sum())
        # Rows in all other leaves go to scratch cells past the end of ``counts``.
        self.offsets = np.full(len(search.tree), 2 * search.bins, np.int64)
        self.offsets[search.counted] = 2 * self.width * np.arange(len(search.counted))
        self.cells = np.zeros(2 * (search.bins + self.width), np.uint32)
        self.counts = self.cells[: 2 * search.bins]

    def add(
        self, place: tuple, bins: np.ndarray, labels: np.ndarray, mask_fn: Callable
    ) -> None:
        """Add a block to the histogram, skipping traversal for rows in large uncounted leaves."""
        row_mask = ~_compute_path_mask(self.skipped, mask_fn) if self.skipped else None
        rows, bootstrap_counts = _sample(len(labels), *self.key, *place, among=row_mask)
        cells = self.offsets.take(self.routes.leaves(bins, rows), mode="wrap")
        cells += labels.take(rows, mode="wrap") * self.width
        for start, column in zip(self.starts, bins):
            np.add.at(
                self.cells[start:],
                cells + column.take(rows, mode="wrap"),
                bootstrap_counts,
            )


@dataclass(frozen=True)
class _TreeGrower:
    """Grows trees by level, with ``widths`` bins per feature and ``tried`` features per node."""

    widths: np.ndarray
    tried: int
    depth: int
    min_leaf_rows: int
    weights: np.ndarray
    seed: int

    def roots(self, trees: list[np.ndarray]) -> list[_Search]:
        """Return the split search for each tree's root."""
        root, num_bins = np.array([0]), self.widths.sum()
        return [
            _Search(
                tree_idx, tree, root, self._features(tree_idx, 0, 1), root, num_bins
            )
            for tree_idx, tree in enumerate(trees)
        ]

    def next_searches(
        self,
        trees: list[np.ndarray],
        completed: Sequence[_Search],
        splits: Mapping[int, list[tuple]],
    ) -> Iterator[_Search]:
        """Yield the next level's searches over the impure leaves created by ``splits``."""
        level = int(completed[0].tree["level"][completed[0].nodes[0]]) + 1
        batch_size = max(_BINS_PER_SEARCH // self.widths.sum(), 1)
        for source, parent_search in enumerate(completed if level < self.depth else ()):
            tree_idx = parent_search.number
            tree = trees[parent_search.number]
            is_splittable = (
                (tree["level"] == level) & (tree["share"] > 0) & (tree["share"] < 1)
            )
            leaves = np.flatnonzero(is_splittable)
            left_ids = tree["child"][parent_search.nodes]
            candidates = self._features(tree_idx, level, len(leaves))
            smaller = left_ids + [split[-1] for split in splits[source]]
            parents = np.flatnonzero(
                np.isin(_sibling_pair_id(left_ids), _sibling_pair_id(leaves))
            )
            for start in range(0, len(parents), batch_size):
                batch = parents[start : start + batch_size]
                in_batch = np.isin(
                    _sibling_pair_id(leaves), _sibling_pair_id(left_ids[batch])
                )
                nodes = leaves[in_batch]
                features = candidates[in_batch]
                num_bins = self.widths.sum() * len(batch)
                yield _Search(
                    tree_idx,
                    tree,
                    nodes,
                    features,
                    smaller[batch],
                    num_bins,
                    source,
                    batch,
                )

    def counts(
        self, searches: Sequence[_Search], blocks: Iterable[tuple]
    ) -> Iterator[tuple]:
        """Yield each search's compressed partial histogram over ``blocks``."""
        tune_worker_memory()
        if not (blocks := list(blocks)):
            return
        make_builder = partial(
            _HistogramBuilder,
            widths=self.widths,
            seed=self.seed,
            some_bins=blocks[0][1],
        )
        ends = list(accumulate(search.bins for search in searches))
        for _, indices in groupby(
            range(len(ends)), lambda idx: ends[idx] // _BINS_PER_SWEEP
        ):
            builders = {idx: make_builder(searches[idx]) for idx in indices}
            for key, bins, labels in blocks:
                # The trees share most splits, so evaluate each once and reuse its mask.
                mask_fn = _make_split_mask_fn(bins)
                for builder in builders.values():
                    builder.add(key, bins, labels, mask_fn)
            for key in list(builders):
                yield key, (_COUNTED, *_compress_counts(builders.pop(key).counts))

    def splits(
        self, searches: Sequence[_Search], tallied: tuple
    ) -> tuple[int, list[tuple]]:
        """Find the best split for each node of a search from its merged histogram."""
        search_idx, histogram = tallied
        by_feature = np.split(histogram, self.widths.cumsum()[:-1], axis=2)
        return search_idx, [
            self._split(
                features, np.hstack([by_feature[feature][node] for feature in features])
            )
            for node, features in enumerate(searches[search_idx].features)
        ]

    def _features(self, tree_idx: int, level: int, num_nodes: int) -> np.ndarray:
        """Sample the candidate features for each of ``num_nodes`` nodes at a tree level."""
        draws = np.random.PCG64((self.seed, 0, tree_idx, level)).random_raw(
            (num_nodes, len(self.widths))
        )
        return np.sort(draws.argsort()[:, : self.tried])

    def _split(self, features: np.ndarray, counts: np.ndarray) -> tuple:
        """Find a node's best split.

        Returns (node probability, gain, feature, last left bin, child probabilities, smaller side).
        """
        widths = self.widths[features]
        cum_counts = counts.cumsum(axis=1)
        totals = cum_counts[:, widths[0] - 1]
        ends = widths.cumsum()
        weight = self.weights @ totals
        prob = float(self.weights[1] * totals[1] / (weight or 1))
        nonempty = np.flatnonzero(counts[0] + counts[1])
        feature_indices = ends.searchsorted(nonempty, "right")
        left_counts = cum_counts[:, nonempty] - totals[:, None] * feature_indices
        child_counts = np.array([left_counts, totals[:, None] - left_counts])
        valid = np.flatnonzero(
            child_counts.sum(axis=1).min(axis=0) >= self.min_leaf_rows
        )
        weighted = child_counts[:, :, valid] * self.weights[:, None]
        sizes = weighted.sum(axis=1)
        child_probs = weighted[:, 1] / sizes
        diffs = np.abs(child_probs[0] - child_probs[1])
        gains = (
            2
            * sizes[0]
            * sizes[1]
            / (weight or 1)
            * diffs**2
            * (diffs > _ROUNDING_TOLERANCE)
        )
        if not self.depth or not gains.any():
            return prob, 0.0, 0, _LEAF_BIN_SENTINEL, [], 0
        best = np.argmax(gains >= gains.max() * (1 - _ROUNDING_TOLERANCE))
        feature_idx = feature_indices[valid[best]]
        left = nonempty[valid[best]] - ends[feature_idx] + widths[feature_idx]
        child_stats = child_probs[:, best].tolist(), int(
            child_counts[:, :, valid[best]].sum(axis=1).argmin()
        )
        return (
            prob,
            float(gains[best]),
            int(features[feature_idx]),
            int(left),
            *child_stats,
        )
