"""Model serving: the forest is loaded once per job and scores forms without a shuffle, in batch or streaming mode."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, lit

from aftercare.errors import DataCheckError, MissingArtifactError
from aftercare.functions.clinical import risk_level
from aftercare.models.forest import Encoding
from aftercare.models.shapley import expected_value, shapley_values
from aftercare.models.trees import LEAF, Trees
from aftercare.operators.blocks import to_list_array, to_matrix
from aftercare.schema import FORM_CATEGORICAL_PREDICTORS, FORM_NUMERIC_PREDICTORS

# Enough for 500 complete trees of depth 12, regardless of the training set size.
MAX_SERVED_NODES = 500 * 2**13


def collect_served_nodes(nodes_df: DataFrame) -> pa.Table:
    """Collect a package's nodes to the driver, sorted by tree and node. Raise if there are none or too many to serve."""
    nodes = nodes_df.limit(MAX_SERVED_NODES + 1).toArrow()
    if not len(nodes):
        raise MissingArtifactError("the model package holds no tree")
    if len(nodes) > MAX_SERVED_NODES:
        raise DataCheckError(
            f"a served forest may have at most {MAX_SERVED_NODES} nodes"
        )
    return nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])


@dataclass(frozen=True)
class ServedForest:
    """A forest over the ten form predictors, small enough to be sent to every task."""

    trees: Trees
    encoding: Encoding
    version: str
    threshold: float

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame) -> "ServedForest":
        """Load a forest from one row per node, where node n leads to 2n if its split condition holds, else to 2n+1."""
        nodes = collect_served_nodes(nodes_df).to_pandas()
        column = np.full(len(nodes), LEAF)
        cut = nodes["cut"].to_numpy(copy=True)
        categories = {}
        for feature_index, name in enumerate(
            [*FORM_NUMERIC_PREDICTORS, *FORM_CATEGORICAL_PREDICTORS]
        ):
            node_kind = "at_most" if name in FORM_NUMERIC_PREDICTORS else "equals"
            split_mask = (
                (nodes["feature"] == name) & (nodes["node_kind"] == node_kind)
            ).to_numpy()
            column[split_mask] = feature_index
            if node_kind == "equals":
                distinct_values, cut[split_mask] = np.unique(
                    nodes["category"][split_mask], return_inverse=True
                )
                categories[name] = distinct_values.tolist()

        tree_sizes = nodes.groupby("tree_no").size().to_numpy()
        if 2 * np.count_nonzero(column != LEAF) + len(tree_sizes) != len(nodes):
            raise DataCheckError(
                "the model package lacks nodes or has tests that do not fit the form"
            )
        node_arrays = {
            "column": column,
            "cut": cut,
            "n_train": nodes["n_train"].to_numpy(),
            "p": nodes["p"].to_numpy(),
        }
        offsets = np.append(0, np.cumsum(tree_sizes))
        table = pa.table(
            {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in node_arrays.items()
            }
        )
        version = nodes["model_version"].iloc[0]
        threshold = float(nodes["threshold"].iloc[0])
        return cls(
            Trees(table, len(FORM_NUMERIC_PREDICTORS)),
            Encoding(FORM_NUMERIC_PREDICTORS, categories),
            version,
            threshold,
        )

    def probability(self, forms_df: DataFrame) -> Column:
        """Return each form's predicted probability: the mean leaf value across all trees."""
        trees = self.trees

        @arrow_udf("double")
        def forest_probability(features: pa.Array) -> pa.Array:
            sums = np.zeros(len(features))
            for _, row_slice, leaves in trees.leaves(to_matrix(features)):
                sums[row_slice] += trees.p.take(leaves)
            return pa.array(sums / len(trees.roots))

        return forest_probability(self.encoding.features(forms_df, "double"))

    def score(self, forms_df: DataFrame) -> DataFrame:
        """Add ``p``, ``risk_level``, ``threshold`` and ``model_version`` to valid forms."""
        return forms_df.withColumn("p", self.probability(forms_df)).withColumns(
            {
                "risk_level": risk_level("p", high_from=self.threshold),
                "threshold": lit(self.threshold),
                "model_version": lit(self.version),
            }
        )

    def explain(self, forms_df: DataFrame) -> DataFrame:
        """Add ``base_value`` and ``factors``, an array of each ``feature`` with its Shapley ``contribution``."""
        trees = self.trees

        @arrow_udf("array<double>")
        def contributions(features: pa.Array) -> pa.Array:
            return to_list_array(shapley_values(trees, to_matrix(features)))

        factors = arrays_zip(
            lit(self.encoding.columns).alias("feature"),
            contributions(self.encoding.features(forms_df, "double")).alias(
                "contribution"
            ),
        )
        return forms_df.withColumns(
            {"factors": factors, "base_value": lit(expected_value(trees))}
        )
