"""Random forests stored as a DataFrame of trees, so neither the data nor the models must fit in one process.

A study needs many forests: several hyperparameter settings on each of several samples, such as
cross-validation folds. They are fitted and scored together. Settings that differ only in tree count,
maximum depth or minimum split size use one *shared fit*, identified by ``growth_no``, because a smaller
forest is a prefix of a larger one, and a more constrained tree is a pruned version of a less constrained one.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, partial
from itertools import accumulate, batched, starmap
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    create_map,
    get,
    lit,
    map_keys,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from aftercare.errors import DataCheckError
from aftercare.functions.cells import text_array
from aftercare.models.growth import grow_trees
from aftercare.models.search_space import ForestSettings
from aftercare.models.trees import Trees
from aftercare.operators.blocks import (
    serialise_rows,
    to_list_array,
    to_matrix,
    cogroup_by_task,
    replicate_to_blocks,
    from_bytes,
    cogroup_streaming,
    assign_block,
    estimate_task_count,
)
from aftercare.operators.copies import row_multiplicity
from aftercare.operators.encoding import collect_model_categories
from aftercare.operators.evaluation import score_counts
from aftercare.operators.resampling import ClassSizes
from aftercare.schema import SEED
from aftercare.sources.storage import Output, materialise

ROWS_PER_BLOCK = 2_000_000
SUMS_PER_BLOCK = 8_000_000
NODES_PER_BLOCK = 4_000_000
# Number of packs (serialised row batches) deserialised at a time for scoring. The rest of the block stays compressed.
OPEN_PACKS = 6
_PACK_SUMS = "pack bigint, positions array<int>, sums binary"


@dataclass(frozen=True)
class Encoding:
    """The feature vector layout: numeric columns, then one code per categorical column (-1 for unseen values).

    Synthetic rows may blend categories, given as a map from value to weight. When learned from such
    rows, the encoding is ``blended`` and uses one numeric feature per category instead.
    """

    numbers: Sequence[str]
    categories: dict[str, list[str]]
    blended: bool = False

    @classmethod
    def learn(cls, rows: DataFrame, predictors: Sequence[str]) -> "Encoding":
        """Infer the predictor types from the schema and collect the categories from the data."""
        blended_cols = _blended_columns(rows)
        unblended = rows.withColumns(
            {name: map_keys(name)[0] for name in blended_cols}
        ).select(*predictors)
        string_cols = [name for name, dtype in unblended.dtypes if dtype == "string"]
        return cls(
            [name for name in predictors if name not in string_cols],
            collect_model_categories(unblended, string_cols),
            bool(blended_cols),
        )

    @property
    def columns(self) -> list[str]:
        """The predictors in feature vector order."""
        return [*self.numbers, *self.categories]

    @property
    def n_numbers(self) -> int:
        """The number of leading vector entries that are numeric features rather than category codes."""
        return len(self.numbers) + (
            sum(map(len, self.categories.values())) if self.blended else 0
        )

    def features(self, rows: DataFrame, element_type: str = "float") -> Column:
        """Build the feature vector column for ``rows``."""
        blended_cols = _blended_columns(rows)

        def encode_weights(name: str, values: list[str]) -> Column:
            weights = col(name) if name in blended_cols else create_map(name, lit(1.0))
            return transform(
                text_array(values),
                lambda value: zeroifnull(try_element_at(weights, value)),
            )

        if self.blended:
            vector = concat(
                array(*self.numbers), *starmap(encode_weights, self.categories.items())
            )
        elif self.categories:
            # A single loop over the categorical columns keeps the generated method short enough for the JVM to JIT-compile.
            vocabularies = array(*map(text_array, self.categories.values()))
            row_values = array(*self.categories)
            codes = zip_with(
                vocabularies,
                row_values,
                lambda vocabulary, value: array_position(vocabulary, value) - 1,
            )
            vector = concat(array(*self.numbers), codes)
        else:
            vector = array(*self.numbers)
        return vector.cast(f"array<{element_type}>").alias("features")


def _blended_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "map<string,double>"]


def group_by_shared_fit(
    settings: Sequence[ForestSettings],
) -> dict[ForestSettings, list[int]]:
    """Map the settings of each shared fit to the indices of the ``settings`` that can be derived from it."""
    groups: dict[ForestSettings, list[int]] = {}
    canonical = [setting.canonical() for setting in settings]
    for index, setting in enumerate(canonical):
        groups.setdefault(
            replace(setting, n_trees=0, max_depth=0, min_split=0), []
        ).append(index)
    shared_fits = {}
    for indices in groups.values():
        group = [canonical[index] for index in indices]
        least_constrained = replace(
            group[0],
            n_trees=max(setting.n_trees for setting in group),
            max_depth=max(setting.max_depth for setting in group),
            min_split=min(setting.min_split for setting in group),
        )
        shared_fits[least_constrained] = indices
    return shared_fits


def _sample_column(rows: DataFrame) -> Column:
    return (
        (col("sample") if "sample" in rows.columns else lit(0))
        .cast("int")
        .alias("sample")
    )


@dataclass(frozen=True)
class Forests:
    """A fitted forest for each of ``settings`` on each sample."""

    trees: DataFrame
    encoding: Encoding
    settings: Sequence[ForestSettings]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        predictors: Sequence[str],
        settings: Sequence[ForestSettings],
        seed: int = SEED,
    ) -> "Forests":
        """Fit forests that predict ``y``. The rows may also have ``n_copies`` and a zero-based ``sample`` index.

        Samples share only the category codes. Each learns its own bins and usable predictors,
        so its forests are identical to those from fitting that sample separately.
        """
        encoding = Encoding.learn(rows, predictors)
        n_copies = row_multiplicity(rows).alias("n_copies")
        encoded = materialise(
            rows.select(_sample_column(rows), encoding.features(rows), "y", n_copies)
        )
        counts = score_counts(encoded, "sample").collect()
        class_sizes = {
            sample: ClassSizes(n_rows - n_positive, n_positive)
            for sample, n_rows, n_positive in counts
        }
        if len(class_sizes) <= max(class_sizes, default=0):
            raise DataCheckError("there are no rows to fit a forest on")
        trees = grow_trees(
            encoded,
            encoding.n_numbers,
            class_sizes,
            list(group_by_shared_fit(settings)),
            seed,
        )
        return cls(trees, encoding, tuple(settings))

    def of_sample(self, sample: int) -> "Forests":
        """Return the forests of one sample, renumbered as sample 0."""
        return replace(
            self,
            trees=self.trees.filter(col("sample") == sample).withColumn(
                "sample", lit(0)
            ),
        )

    def shape(self) -> tuple[int, int]:
        """Return the number of trees and the maximum leaf depth, with roots at depth 0."""

        def compute_batch_shapes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "n_trees": [len(batch)],
                        "depth": [len(list(Trees(batch, 0).levels()))],
                    }
                )

        batch_shapes = self.trees.mapInArrow(
            compute_batch_shapes, "n_trees bigint, depth bigint"
        )
        return tuple(batch_shapes.agg(F.sum("n_trees"), F.max("depth")).first())

    def score(
        self, rows: DataFrame, keep: Sequence[str], features: Column | None = None
    ) -> DataFrame:
        """Return the ``keep`` columns, which must form a unique key, with probability ``p`` for each ``setting_no``.

        Each row is scored by the forests of its ``sample``.
        """
        features = self.encoding.features(rows) if features is None else features
        sums = self._sums(
            rows, keep, features, _LeafProbabilitySummer, len(self.settings)
        )
        totals = sums.select(*keep, posexplode("sums").alias("setting_no", "total"))
        n_trees = get(
            lit([setting.n_trees for setting in self.settings]), col("setting_no")
        )
        return totals.select(*keep, "setting_no", (col("total") / n_trees).alias("p"))

    def score_swaps(
        self, rows: DataFrame, keep: Sequence[str], original_col: str, donor_col: str
    ) -> DataFrame:
        """Score single-feature swaps, returning the ``keep`` columns and a ``by_swap`` array. Requires exactly one setting.

        The array holds ``p`` for the ``original_col`` vector, then ``p`` with each feature in turn taken from ``donor_col``.
        """
        [settings], encoding = self.settings, self.encoding
        n_features = encoding.n_numbers if encoding.blended else len(encoding.columns)
        sums = self._sums(
            rows,
            keep,
            concat(original_col, donor_col),
            _FeatureSwapSummer,
            1 + n_features,
        )
        return sums.select(
            *keep,
            transform("sums", lambda total: total / settings.n_trees).alias("by_swap"),
        )

    def _sums(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        features: Column,
        summer_cls: type,
        n_sums: int,
    ) -> DataFrame:
        """Return the ``keep`` columns with the ``sums`` array that ``summer_cls`` computes over all trees.

        The node count determines the strategy: the trees are broadcast if they belong to a single sample
        and fit in one block, and are otherwise cogrouped with the rows in a shuffle.
        """
        rows = rows.select(*keep, features.alias("features"), _sample_column(rows))
        schema = StructType(list(rows.select(*keep).schema)).add(
            "sums", ArrayType(DoubleType())
        )
        make_summer = partial(summer_cls, self.settings, self.encoding.n_numbers)

        node_counts = (
            self.trees.groupBy("sample", "growth_no")
            .agg(F.sum(size("p")).alias("n_nodes"))
            .collect()
        )
        if (
            len({row.sample for row in node_counts}) == 1
            and sum(row.n_nodes for row in node_counts) <= NODES_PER_BLOCK
        ):
            return self._broadcast_sums(rows, make_summer, schema)
        return self._block_sums(rows, make_summer, schema, node_counts, n_sums)

    def _broadcast_sums(
        self, rows: DataFrame, make_summer: Callable, schema: StructType
    ) -> DataFrame:
        trees = rows.sparkSession.sparkContext.broadcast(self.trees.toArrow())
        return rows.mapInArrow(
            lambda batches: map(make_summer(schema.names[:-1], trees.value), batches),
            schema,
        )

    def _block_sums(
        self,
        rows: DataFrame,
        make_summer: Callable,
        schema: StructType,
        node_counts: Sequence[Row],
        n_sums: int,
    ) -> DataFrame:
        """Score like a block matrix product: each task evaluates a bounded block of trees on a bounded block of rows.

        Rows are shuffled as packs, thousands per binary value, and their ``keep`` columns are joined back by pack id.
        Each tree block belongs to a single shared fit, so it emits only the sums for that fit's settings.
        """
        keep = schema.names[:-1]
        packs = rows.mapInArrow(
            partial(_pack_batches, keep),
            "sample int, n_rows bigint, kept binary, features binary",
        )
        packs = materialise(packs.withColumn("pack", monotonically_increasing_id()))
        n_samples = max(row.sample for row in node_counts) + 1
        n_rows = packs.agg(zeroifnull(F.sum("n_rows"))).first()[0]
        shared_fits = group_by_shared_fit(self.settings)
        blocks_per_fit = [
            min(
                ceil(
                    max(
                        row.n_nodes for row in node_counts if row.growth_no == growth_no
                    )
                    / NODES_PER_BLOCK
                ),
                fit_settings.n_trees,
            )
            for growth_no, fit_settings in enumerate(shared_fits)
        ]
        *block_offsets, n_tree_blocks = accumulate(blocks_per_fit, initial=0)
        block_offset, n_fit_blocks = (
            get(lit(per_fit), col("growth_no"))
            for per_fit in (block_offsets, blocks_per_fit)
        )
        sums_per_row = n_sums * max(map(len, shared_fits.values())) / len(self.settings)
        cores_per_tree_block = rows.sparkSession.sparkContext.defaultParallelism / (
            n_samples * n_tree_blocks
        )
        n_row_blocks = ceil(
            max(
                n_rows / n_samples / min(ROWS_PER_BLOCK, SUMS_PER_BLOCK / sums_per_row),
                cores_per_tree_block,
            )
        )

        def assign_tasks(
            df: DataFrame, row_block: Column, tree_block: Column
        ) -> DataFrame:
            task = (
                col("sample") * n_row_blocks + col("_across")
            ) * n_tree_blocks + col("_down")
            with_blocks = df.withColumn("_across", row_block).withColumn(
                "_down", tree_block
            )
            return with_blocks.select(*df.columns, task.alias("task"))

        # A pack id stores its partition id in bits 33 and up, so this distributes each partition's packs round-robin.
        round_robin_key = shiftright("pack", 33) + col("pack") % (1 << 33)
        blocks = cogroup_by_task(
            assign_tasks(
                packs.drop("kept"),
                assign_block(round_robin_key, n_row_blocks),
                replicate_to_blocks(n_tree_blocks),
            ),
            assign_tasks(
                self.trees,
                replicate_to_blocks(n_row_blocks),
                block_offset + assign_block(col("tree_no"), n_fit_blocks),
            ),
            n_samples * n_row_blocks * n_tree_blocks,
        )
        partial_sums = blocks.applyInArrow(
            lambda block, trees: _compute_partial_sums(make_summer([], trees), block),
            _PACK_SUMS,
        )
        n_tasks = estimate_task_count(rows.sparkSession, n_rows)
        packed_keys = packs.select("pack", "kept")
        merge_sums = partial(_merge_partial_sums, n_sums)
        return cogroup_streaming(
            packed_keys,
            partial_sums,
            col("pack"),
            n_tasks,
            merge_sums,
            schema.toDDL(),
            round_robin_key.cast("int"),
        )

    def save(self, model_dir: Output, threshold: float) -> None:
        """Write the trees first, then the model ``card`` with the encoding, settings and threshold needed to use them."""
        model_dir.table("trees", self.trees)
        card = {
            "encoding": asdict(self.encoding),
            "settings": list(map(asdict, self.settings)),
            "threshold": threshold,
        }
        model_dir.document("card", card)

    @classmethod
    def load(cls, model_dir: Output) -> tuple["Forests", float]:
        """Load the saved forests and their decision threshold."""
        trees = model_dir.spark.read.parquet(model_dir.path("trees"))
        card = model_dir.read_document("card")
        settings = [ForestSettings(**params) for params in card["settings"]]
        return cls(trees, Encoding(**card["encoding"]), settings), card["threshold"]


def _pack_batches(
    keep: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sample in (
            pa.array([sample_no], pa.int32())
            for sample_no in pc.unique(batch["sample"]).to_pylist()
        ):
            sample_batch = batch.filter(pc.is_in(batch["sample"], sample))
            keys = serialise_rows(sample_batch.select(keep))
            features = serialise_rows(sample_batch.select(["features"]))
            yield pa.record_batch(
                {
                    "sample": sample,
                    "n_rows": [len(sample_batch)],
                    "kept": [keys],
                    "features": [features],
                }
            )


def _compute_partial_sums(summer: Callable, packs: pa.Table) -> pa.Table:
    """Return each pack's partial ``sums`` and their column ``positions``, omitting all-zero columns."""
    positions, partial_sums = [], []
    for pack_group in batched(packs["features"], OPEN_PACKS):
        batches = [from_bytes(pack.as_py()) for pack in pack_group]
        sums = to_matrix(summer(pa.Table.from_batches(batches))["sums"])
        positions += [nonzero_cols := np.flatnonzero(sums.any(axis=0))] * len(batches)
        partial_sums += [
            part.tobytes()
            for part in np.split(
                sums[:, nonzero_cols], np.cumsum(list(map(len, batches)))[:-1]
            )
        ]
    positions, partial_sums = pa.array(
        [indices.tolist() for indices in positions], pa.list_(pa.int32())
    ), pa.array(partial_sums, pa.binary())
    return pa.table(
        {"pack": packs["pack"], "positions": positions, "sums": partial_sums}
    )


def _merge_partial_sums(
    n_sums: int, pack: dict, parts: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    keys = from_bytes(pack["kept"])
    sums = np.zeros((len(keys), n_sums))
    for part in parts:
        sums[:, part["positions"]] += np.frombuffer(part["sums"]).reshape(
            len(keys), len(part["positions"])
        )
    yield keys.append_column("sums", to_list_array(sums))


class _LeafProbabilitySummer:
    """Sum the leaf probabilities of a task's trees for each row and setting."""

    def __init__(
        self,
        settings: Sequence[ForestSettings],
        n_numbers: int,
        keep: list[str],
        trees: pa.Table,
    ) -> None:
        self._settings = [setting.canonical() for setting in settings]
        self._keep = keep
        self._growths = []
        for growth_no, setting_indices in enumerate(
            group_by_shared_fit(settings).values()
        ):
            table = trees.filter(pc.equal(trees["growth_no"], growth_no))
            fitted_trees = Trees(table, n_numbers)
            self._growths.append(
                (
                    fitted_trees,
                    table["tree_no"].to_pylist(),
                    cache(fitted_trees.pruned_p),
                    setting_indices,
                )
            )

    def __call__(self, rows: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
        features = to_matrix(rows["features"])
        sums = np.zeros((len(self._settings), len(rows)))
        for fitted_trees, tree_numbers, pruned_p, setting_indices in self._growths:
            settings_by_limits = defaultdict(list)
            for index in setting_indices:
                setting = self._settings[index]
                settings_by_limits[setting.max_depth, setting.min_split].append(
                    (index, setting.n_trees)
                )
            for tree, row_slice, leaves in fitted_trees.leaves(features):
                for limits, group in settings_by_limits.items():
                    if active_indices := [
                        index
                        for index, n_trees in group
                        if tree_numbers[tree] < n_trees
                    ]:
                        p = pruned_p(*limits)[leaves]
                        for index in active_indices:
                            sums[index, row_slice] += p
        return rows.select(self._keep).append_column("sums", to_list_array(sums.T))


class _FeatureSwapSummer(_LeafProbabilitySummer):
    """Sum the leaf probabilities of a task's trees for each original vector, then for each feature swap with its donor."""

    def __call__(self, rows: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
        [settings], [(fitted_trees, _, pruned_p, _)] = self._settings, self._growths
        original, donor = np.hsplit(to_matrix(rows["features"]), 2)
        sums = fitted_trees.swap_sums(
            pruned_p(settings.max_depth, settings.min_split), original, donor
        )
        return rows.select(self._keep).append_column("sums", to_list_array(sums))
