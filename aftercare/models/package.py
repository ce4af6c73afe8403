"""The model package: versioned releases of the form model, each with a node table and a metrics document.

Releases are immutable and are committed only once their metrics are written. If retraining fails
partway, the previous release continues to be served.
"""

from collections.abc import Mapping
from posixpath import basename

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    get,
    inline,
    lit,
    struct,
    when,
)

from aftercare.errors import MissingArtifactError
from aftercare.functions.cells import text_array, translate
from aftercare.models.forest import Forests
from aftercare.models.served import ServedForest
from aftercare.models.trees import LEAF, Trees
from aftercare.schema import NOT_MEASURED
from aftercare.sources.storage import Output, exists
from aftercare.sources.tables import get_table_path

# A fixed input whose score is recorded with each release to detect whether the model has been replaced.
REFERENCE_CASE = {
    "age": "[70-80)",
    "admission_type_id": "1",
    "medical_specialty": "Nephrology",
    "time_in_hospital": 9,
    "number_diagnoses": 9,
    "num_medications": 21,
    "number_inpatient": 5,
    "number_emergency": 2,
    "a1cresult": NOT_MEASURED,
    "med_change": "Ch",
}
_RELEASES_DIR = "releases"


def build_node_table(forest: Forests, version: str, threshold: float) -> DataFrame:
    """Flatten a single fitted forest into one row per node, decoding its splits into feature names and categories."""
    encoding = forest.encoding

    @arrow_udf("array<bigint>")
    def assign_node_ids(tree_structs: pa.Array) -> pa.Array:
        trees = Trees(pa.Table.from_struct_array(tree_structs), n_numbers=0)
        node_ids = np.ones(len(trees.p), np.int64)
        for nodes in trees.levels():
            node_ids[trees.child[nodes]], node_ids[trees.child[nodes] + 1] = (
                2 * node_ids[nodes],
                2 * node_ids[nodes] + 1,
            )
        return pa.ListArray.from_arrays(np.append(trees.roots, len(node_ids)), node_ids)

    array_cols = ("column", "cut", "n_train", "p")
    nodes_df = (
        forest.trees.withColumn("node_no", assign_node_ids(struct(*array_cols)))
        .select("tree_no", inline(arrays_zip("node_no", *array_cols)))
        .withColumn("feature", get(lit(encoding.columns), col("column").cast("int")))
    )
    is_numeric = col("feature").isin(*encoding.numbers)
    category_index = col("cut").try_cast("int")
    category = translate(
        "feature",
        {
            name: get(text_array(values), category_index)
            for name, values in encoding.categories.items()
        },
    )
    return nodes_df.select(
        col("tree_no").cast("bigint"),
        "node_no",
        when(col("column") == LEAF, "leaf")
        .when(is_numeric, "at_most")
        .otherwise("equals")
        .alias("node_kind"),
        "feature",
        when(is_numeric, col("cut").cast("double")).otherwise(0.0).alias("cut"),
        category.alias("category"),
        "n_train",
        col("p").cast("double"),
        lit(version).alias("model_version"),
        lit(threshold).alias("threshold"),
    ).fillna("")


def score_reference_case(spark: SparkSession, model: ServedForest) -> float:
    """Return the model's predicted probability for ``REFERENCE_CASE``."""
    case_df = spark.range(1, numPartitions=1).withColumns(
        {name: lit(value) for name, value in REFERENCE_CASE.items()}
    )
    return model.score(case_df).first().p


def publish_release(
    package: Output, forest: Forests, name: str, threshold: float, metrics: Mapping
) -> Output:
    """Write the next release, checking that its nodes load and score before committing it by writing the metrics."""
    release = package.next_version(_RELEASES_DIR)
    version = f"{name}_r{int(basename(release.folder))}"
    reloaded_model = ServedForest.from_nodes(
        release.table("nodes", build_node_table(forest, version, threshold))
    )
    metadata = {
        "model_version": version,
        "threshold": threshold,
        "anchor_p": score_reference_case(package.spark, reloaded_model),
    }
    release.document("metrics", {**metadata, **metrics})
    return release


def get_current_release(spark: SparkSession, package_dir: str) -> Output:
    """Return the latest complete release of a package."""
    return Output(spark, package_dir).latest_version(_RELEASES_DIR, last_part="metrics")


def load_served_nodes(
    spark: SparkSession, data_dir: str, package_dir: str | None = None
) -> DataFrame:
    """Load the current release's node table, or the ``forest_nodes`` input table if no package is given."""
    nodes_path = (
        get_current_release(spark, package_dir).path("nodes")
        if package_dir
        else get_table_path(data_dir, "forest_nodes")
    )
    if not exists(spark, nodes_path):
        raise MissingArtifactError(f"no model package at {nodes_path}")
    return spark.read.parquet(nodes_path)


def load_served_forest(
    spark: SparkSession, data_dir: str, package_dir: str | None = None
) -> ServedForest:
    """Load the forest from the node table returned by ``load_served_nodes``."""
    return ServedForest.from_nodes(load_served_nodes(spark, data_dir, package_dir))
