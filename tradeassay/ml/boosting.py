"""Gradient boosting with logistic loss, trained from per-bin histograms over all rows.

Spark caches the rows as blocks of small integers, and each tree level is one aggregation over
them. The bin thresholds, subsampling and loss match MLlib's ``GBTClassifier``, and so does the
model, except that ties between splits always go to the first. ``GBTClassifier`` builds and caches
several objects per row and round, which is too slow for tens of millions of rows.
"""

import json
import math
import operator
import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, floor, rand

from tradeassay.ml.workers import tune_worker_memory
from tradeassay.session import session_settings

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A columnar block of rows: ``cells`` holds the packed feature bins, ``widths`` the bin count per
# feature, ``draws`` a subsample bit per remaining round, and ``places`` an index into ``signs`` and
# ``margins``. Rows with the same label and leaves share an index and one residual computation.
_Block = SimpleNamespace
_Bins = Sequence[np.ndarray] | Mapping[int, np.ndarray]
# Tree traversal makes many calls on narrow arrays, so combine batches to amortize call overhead.
_BATCHES_PER_BLOCK = 13
# Per-cell sums are numerous, so reduce them to per-bin sums only after several blocks.
_BLOCKS_PER_HISTOGRAM = 8
# Larger chunks of complex-valued terms would evict those sums from the CPU cache.
_TERMS_PER_CHUNK = 2**15
_CELLS_PER_COLUMN = 2**16 - 1
_MAX_TABLE_SLOTS_PER_KEY = 64
_MASK_BITS_PER_COLUMN = 16
_PACKING_SETTINGS = {
    # Fused into one method, the sampling code for all rounds is too long for the JVM to compile.
    "spark.sql.codegen.hugeMethodLimit": 8_000,
    # Rows are fixed-width, so skip the batch size check after each row.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
}
# Packed blocks are much smaller than the input, so coalesce up to this many partitions per task.
_PARTITIONS_PER_TASK = 64
# Reapplying the latest tree is cheaper than re-caching all margins after every round.
_ROUNDS_PER_CACHE, _ROUNDS_PER_CHECKPOINT = 2, 100
_ROUNDING_TOLERANCE = 1e-10


@dataclass
class Node:
    """A tree node. Rows go to the first child if their ``feature`` bin is at most ``left``."""

    value: float = 0.0
    gain: float = 0.0
    feature: int = 0
    left: int = 0
    children: list["Node"] = field(default_factory=list)

    def nodes(self) -> list["Node"]:
        """Return this node and its descendants in preorder."""
        return [self, *(node for child in self.children for node in child.nodes())]

    def leaves(self, bins: _Bins) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf values and each row's leaf index."""
        values = np.array([node.value for node in self.nodes() if not node.children])
        leaf_ids = np.arange(len(values), dtype=np.min_scalar_type(len(values)))
        return values, self._reached(bins, iter(leaf_ids))

    def parted(
        self, bins: _Bins, row_mask: np.ndarray
    ) -> Iterator[tuple["Node", np.ndarray]]:
        """Yield each leaf with a mask of the rows in ``row_mask`` that reach it."""
        if not self.children:
            yield self, row_mask
            return
        goes_right = bins[self.feature] > self.left
        goes_right &= row_mask
        yield from self.children[0].parted(bins, row_mask ^ goes_right)
        yield from self.children[1].parted(bins, goes_right)

    def _reached(
        self, bins: _Bins, leaf_ids: Iterator[np.unsignedinteger]
    ) -> np.ndarray:
        if not self.children:
            return next(leaf_ids)
        left, right = (child._reached(bins, leaf_ids) for child in self.children)
        # Select arithmetically, since ``np.where`` would branch for every row.
        row_leaves = (
            (bins[self.feature] > self.left)
            .view(np.uint8)
            .astype(left.dtype, copy=False)
        )
        row_leaves *= right - left
        row_leaves += left
        return row_leaves


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a margin, with features binned by ``cuts``."""

    cuts: list[np.ndarray]
    trees: list[Node]

    def chance(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability of label 1. Features must be non-null."""

        @arrow_udf("double")
        def boosted_probability(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            tune_worker_memory()
            return self._chances(batches if len(self.cuts) > 1 else zip(batches))

        return boosted_probability(*features)

    def _chances(self, batches: Iterable[Sequence[pa.Array]]) -> Iterator[pa.Array]:
        for group in _batched(batches, _BATCHES_PER_BLOCK):
            bins = _bin_features(
                [pa.chunked_array(chunks).to_numpy() for chunks in zip(*group)],
                self.cuts,
            )
            margins = np.zeros(len(bins[0]))
            for tree in self.trees:
                values, leaf_ids = tree.leaves(bins)
                margins += values.take(leaf_ids, mode="wrap")
            yield pa.array(1 / (1 + np.exp(-2 * margins)))

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total reduction in squared error."""
        nodes = [node for tree in self.trees for node in tree.nodes()]
        gains = np.bincount(
            [x.feature for x in nodes], [x.gain for x in nodes], len(self.cuts)
        )
        return (gains / (gains.sum() or 1)).tolist()

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(
            [[cuts.tolist() for cuts in self.cuts], list(map(asdict, self.trees))]
        )

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        """Deserialize a model from the output of ``to_json``."""
        cuts, trees = json.loads(text, object_hook=lambda fields: Node(**fields))
        return cls(list(map(np.array, cuts)), trees)


def boost(
    rows: DataFrame,
    cuts: Mapping[str, np.ndarray],
    *,
    rounds: int,
    depth: int,
    rate: float,
    subsample: float,
    weights: tuple[float, float],
    seed: int,
    core_share: float = 1.0,
) -> BoostedTrees:
    """Train boosted trees to predict the 0/1 ``label`` from the feature columns in ``cuts``.

    Each round's ``subsample`` depends on partitioning and row order, so both must be deterministic.
    ``weights`` are the class weights for labels 0 and 1. ``core_share`` is the fraction of the
    cluster's cores used for aggregation.
    """
    if rounds < 1 or depth < 0 or not (0 < rate <= 1 and 0 < subsample <= 1):
        raise ValueError(
            f"Cannot boost with {rounds=}, {depth=}, {rate=} and {subsample=}."
        )
    widths = [len(thresholds) + 1 for thresholds in cuts.values()]
    train_df = rows.select("label", *cuts, *_subsample_masks(rounds, subsample, seed))
    pack = partial(_pack_blocks, cuts=list(cuts.values()), rounds=rounds)
    with session_settings(rows.sparkSession, _PACKING_SETTINGS):
        packed = train_df.mapInArrow(pack, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )
    cores = max(int(core_share * packed.context.defaultParallelism), 1)
    waves = math.ceil(packed.getNumPartitions() / (cores * _PARTITIONS_PER_TASK))
    cached = [
        packed.coalesce(cores * waves).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    ]
    trees, pending = [], ()
    try:
        for round_idx in range(rounds):
            if len(pending) == _ROUNDS_PER_CACHE:
                updated, pending = (
                    cached[-1].map(partial(_update_margins, trees=pending)),
                    (),
                )
                cached.append(updated.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if round_idx % _ROUNDS_PER_CHECKPOINT == 0:
                    updated.checkpoint()
            boosting_round = _BoostingRound(
                pending, widths, weights, is_first=not trees
            )
            tree = boosting_round.grow(cached[-1], depth)
            for node in tree.nodes():
                node.value *= rate if trees else 1
            trees.append(tree)
            pending += (tree,)
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for blocks in cached:
            blocks.unpersist()
    return BoostedTrees(list(cuts.values()), trees)


def _subsample_masks(rounds: int, subsample: float, seed: int) -> Iterator[Column]:
    """Yield bitmask columns with one bit per round, set if the row is in that round's sample."""
    for start in range(0, rounds, _MASK_BITS_PER_COLUMN):
        # The floor is -1 (all bits set) for a draw below ``subsample``. A comparison would branch.
        bits = (
            floor(rand(seed + round_idx + 1) - subsample).bitwiseAND(
                1 << (round_idx - start)
            )
            for round_idx in range(rounds)[start : start + _MASK_BITS_PER_COLUMN]
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        yield mask.cast("int").alias(f"_draws_{start}")


def _batched(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray], rounds: int
) -> Iterator[pa.RecordBatch]:
    tune_worker_memory()
    widths = [len(thresholds) + 1 for thresholds in cuts]
    for group in _batched(batches, _BATCHES_PER_BLOCK):
        labels, *columns = (
            column.to_numpy() for column in pa.Table.from_batches(group).columns
        )
        if not all(np.isfinite(values).all() for values in columns[: len(cuts)]):
            raise ValueError(
                "The features of training rows must not be NaN or infinite."
            )
        positions = (
            divmod(round_idx, _MASK_BITS_PER_COLUMN) for round_idx in range(rounds)
        )
        masks = [
            np.packbits(columns[len(cuts) + word] & (1 << bit) != 0)
            for word, bit in positions
        ]
        block = _Block(
            widths=widths,
            cells=_encode_cells(_bin_features(columns[: len(cuts)], cuts), widths),
            draws=np.array(masks),
            places=labels.astype(np.uint8),
            signs=np.array([-1, 1], np.int8),
            margins=np.zeros(2),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _bin_features(
    features: list[np.ndarray], cuts: list[np.ndarray]
) -> list[np.ndarray]:
    return [
        thresholds.searchsorted(values).astype(np.min_scalar_type(len(thresholds)))
        for values, thresholds in zip(features, cuts, strict=True)
    ]


def _pair_features(widths: list[int]) -> list[dict[int, int]]:
    """Return a mapping of feature to bin count for each packed column.

    Each column holds a high-cardinality feature, preceded by a low-cardinality one if both fit.
    A pair takes two bytes per row, and one addition per row updates both features' histograms.
    """
    remaining = sorted(range(len(widths)), key=widths.__getitem__)
    columns = []
    while remaining:
        features = [remaining.pop()]
        if (
            remaining
            and widths[remaining[0]] * widths[features[0]] <= _CELLS_PER_COLUMN
        ):
            features.insert(0, remaining.pop(0))
        columns.append({feature: widths[feature] for feature in features})
    return columns


def _encode_cells(bins: list[np.ndarray], widths: list[int]) -> list[np.ndarray]:
    """Encode each row's bins as one flat index per packed column."""
    cells = []
    for column in _pair_features(widths):
        indices = np.ravel_multi_index(
            [bins[feature] for feature in column], [*column.values()]
        )
        cells.append(indices.astype(np.min_scalar_type(math.prod(column.values()))))
    return cells


class _PackedBins(dict):
    """A block's bins keyed by feature, decoded lazily from its packed cells."""

    def __init__(self, block: _Block):
        self.block = block

    def __missing__(self, feature: int) -> np.ndarray:
        for (*narrow, wide), cells in zip(
            _pair_features(self.block.widths), self.block.cells
        ):
            width = self.block.widths[wide]
            if feature in narrow:
                self[feature] = cells // width
            elif feature == wide:
                self[feature] = _fast_mod(cells, width) if narrow else cells
        return self[feature]


def _fast_mod(cells: np.ndarray, width: int) -> np.ndarray:
    """Compute ``cells % width`` without NumPy's much slower modulo operator."""
    return (
        cells & (width - 1)
        if width.bit_count() == 1
        else cells - cells // width * width
    )


def _replace_fields(block: _Block, **fields: object) -> _Block:
    return _Block(**vars(block) | fields)


def _update_margins(block: _Block, trees: Sequence[Node]) -> _Block:
    """Return the block with ``trees`` applied to its margins and their subsample masks dropped."""
    if not trees:
        return block
    bins = _PackedBins(block)
    group_ids = block.places
    signs = block.signs
    margins = block.margins
    for tree in trees:
        values, leaf_ids = tree.leaves(bins)
        limit = len(margins) * len(values)
        keys = group_ids.astype(np.min_scalar_type(limit)) * len(values) + leaf_ids
        unique_keys, group_ids = _factorize_keys(keys.astype(np.intp), limit)
        prev_groups, leaves = np.divmod(unique_keys, len(values))
        signs = signs[prev_groups]
        margins = margins[prev_groups] + values[leaves]
    masks = block.draws[len(trees) :]
    return _replace_fields(
        block, draws=masks, places=group_ids, signs=signs, margins=margins
    )


def _factorize_keys(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and each key's index into them. Keys must be below ``limit``.

    Uses a lookup table, unless it would be so large that sorting is cheaper.
    """
    if limit > _MAX_TABLE_SLOTS_PER_KEY * len(keys):
        unique_keys, codes = np.unique(keys, return_inverse=True)
        return unique_keys, codes.astype(np.min_scalar_type(len(unique_keys)))
    seen = np.zeros(limit, bool)
    seen[keys] = True
    unique_keys = np.flatnonzero(seen)
    codes = np.empty(limit, np.min_scalar_type(len(unique_keys)))
    codes[unique_keys] = np.arange(len(unique_keys))
    return unique_keys, codes.take(keys, mode="wrap")


@dataclass(frozen=True)
class _BoostingRound:
    """Fits one tree: to the signed labels in the first round, and to the residuals afterwards.

    ``recent`` holds the trees not yet applied to the cached margins. ``widths`` is the number of
    bins per feature.
    """

    recent: Sequence[Node]
    widths: list[int]
    weights: tuple[float, float]
    is_first: bool

    def grow(self, blocks: RDD, depth: int) -> Node:
        """Grow a tree level by level, deriving each larger sibling by histogram subtraction."""
        root = Node()

        def aggregate_histograms(leaves: list[Node]) -> np.ndarray:
            return blocks.mapPartitions(partial(self._summed, root, leaves)).reduce(
                operator.add
            )

        (hist,) = aggregate_histograms([root])
        weight, target_sum = hist.sum(axis=1)
        root.value, frontier = float(target_sum / (weight or 1)), [(root, hist)]
        for level in range(1, depth + 1):
            pairs = [
                (pair, hist)
                for node, hist in frontier
                if (pair := self._split(node, hist))
            ]
            if level == depth or not pairs:
                break
            child_hists, frontier = (
                aggregate_histograms([smaller for (smaller, _), _ in pairs]),
                [],
            )
            for ((smaller, larger), hist), child_hist in zip(
                pairs, child_hists, strict=True
            ):
                has_rows = hist[0] - child_hist[0] > min(self.weights) / 2
                frontier += [
                    (smaller, child_hist),
                    (larger, (hist - child_hist) * has_rows),
                ]
        return root

    def _summed(
        self, root: Node, leaves: list[Node], blocks: Iterable[_Block]
    ) -> Iterator:
        tune_worker_memory()
        groups = _batched(blocks, _BLOCKS_PER_HISTOGRAM)
        yield sum(self._tallies(root, leaves, *group) for group in groups)

    def _tallies(self, root: Node, leaves: list[Node], *blocks: _Block) -> np.ndarray:
        """Sum the weights and weighted targets of each leaf's sampled rows by feature bin."""
        leaf_blocks = {id(node): [] for node in leaves}
        for block in blocks:
            sampled = np.unpackbits(
                block.draws[len(self.recent)], count=len(block.places)
            )
            for leaf, row_mask in root.parted(_PackedBins(block), sampled.view(bool)):
                if id(leaf) in leaf_blocks:
                    leaf_blocks[id(leaf)].append(
                        self._part(block, np.flatnonzero(row_mask))
                    )
        return np.array([self._tally(group) for group in leaf_blocks.values()])

    def _part(self, block: _Block, rows: np.ndarray) -> _Block:
        """Return a block with the cells and up-to-date margins of the selected rows."""
        group_ids, *cells = (
            col.take(rows, mode="wrap") for col in (block.places, *block.cells)
        )
        return _update_margins(
            _replace_fields(block, cells=cells, places=group_ids, draws=()), self.recent
        )

    def _tally(self, blocks: Iterable[_Block]) -> np.ndarray:
        columns = _pair_features(self.widths)
        hists = [np.zeros([*column.values()], complex) for column in columns]
        for block in blocks:
            group_terms = self._terms(block)
            for start in range(0, len(block.places), _TERMS_PER_CHUNK):
                rows = slice(start, start + _TERMS_PER_CHUNK)
                terms = group_terms.take(block.places[rows], mode="wrap")
                for hist, cells in zip(hists, block.cells, strict=True):
                    np.add.at(hist.ravel(), cells[rows], terms)
        by_feature = {}
        for column, hist in zip(columns, hists, strict=True):
            for axis, feature in enumerate(column):
                by_feature[feature] = (
                    hist.sum(axis=1 - axis) if len(column) == 2 else hist
                )
        sums = np.concatenate(
            [by_feature[feature] for feature in range(len(self.widths))]
        )
        return np.array([sums.real, sums.imag])

    def _terms(self, block: _Block) -> np.ndarray:
        """Pack each group's weight and weighted target as a complex number to sum both at once."""
        targets = signs = block.signs
        if not self.is_first:
            targets = 4 * signs / (1 + np.exp(2 * signs * block.margins))
        terms = np.ones(len(signs), complex)
        terms.imag = targets
        if self.weights != (1, 1):
            terms *= np.where(signs < 0, *self.weights)
        return terms

    def _split(self, node: Node, hist: np.ndarray) -> list[Node]:
        """Apply the split that most reduces squared error; return any children, smaller first."""
        by_size = []
        for feature, (weights, sums) in enumerate(
            np.hsplit(hist, np.cumsum(self.widths)[:-1])
        ):
            nonempty = np.flatnonzero(weights)
            if len(nonempty) < 2:
                continue
            cum_weights = weights[nonempty].cumsum()
            cum_sums = sums[nonempty].cumsum()
            sizes = np.array([cum_weights[:-1], cum_weights[-1] - cum_weights[:-1]])
            means = np.array([cum_sums[:-1], cum_sums[-1] - cum_sums[:-1]]) / sizes
            diffs = np.abs(means[0] - means[1])
            gains = (
                sizes[0]
                * sizes[1]
                / cum_weights[-1]
                * diffs**2
                * (diffs > _ROUNDING_TOLERANCE)
            )
            best = np.argmax(gains >= gains.max() * (1 - _ROUNDING_TOLERANCE))
            if gains[best] > node.gain * (1 + _ROUNDING_TOLERANCE):
                node.gain, node.feature, node.left = (
                    float(gains[best]),
                    feature,
                    int(nonempty[best]),
                )
                node.children = [Node(mean) for mean in means[:, best].tolist()]
                by_size = [node.children[side] for side in np.argsort(sizes[:, best])]
        return by_size
