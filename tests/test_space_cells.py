"""Tests for finding the spatial cells near a point without replicating its row for each cell."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import lit

from aftercare.operators import space_cells
from aftercare.operators.neighbours import to_feature_vectors
from aftercare.operators.space_cells import Cells
from tests.shuffles import measure_shuffle_write_bytes


def test_broadcast_and_join_lookups_return_same_cells_in_one_row_per_point(
    spark, monkeypatch
):
    for name, value in {"POINTS_PER_CELL": 20, "LEVELS_PER_STOREY": 3}.items():
        monkeypatch.setattr(space_cells, name, value)
    pdf = pd.DataFrame(
        np.random.default_rng(0).integers(30, size=(1200, 3)), columns=["a", "b", "c"]
    ).reset_index()
    points_df = to_feature_vectors(
        spark.createDataFrame(pdf), "index", ["a", "b"], ["c"]
    )
    broadcast_cells = Cells.around(points_df, 2)
    queries_df = points_df.withColumn("radius", lit(100.0))

    def collect_nearby_cells(cells):
        return sorted(
            (row.id, sorted(row.cells)) for row in cells.nearby(queries_df, 5).collect()
        )

    cell_assignments, (nearby_cells, shuffle_bytes) = sorted(
        broadcast_cells.locate(points_df).collect()
    ), measure_shuffle_write_bytes(spark, lambda: collect_nearby_cells(broadcast_cells))
    assert [point_id for point_id, _ in nearby_cells] == list(range(1200)) and max(
        len(point_cells) for _, point_cells in nearby_cells
    ) == 5
    assert shuffle_bytes < 2000

    monkeypatch.setattr(space_cells, "MAX_BROADCAST_CUTS", 0)
    join_cells = Cells(broadcast_cells.storeys, 2)
    assert (
        collect_nearby_cells(join_cells) == nearby_cells
        and sorted(join_cells.locate(points_df).collect()) == cell_assignments
    )
