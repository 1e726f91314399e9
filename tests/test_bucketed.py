"""Cell means from the bucketed grid need no shuffle of daily rows."""

import uuid

from climatlas.plans.grid import cell_annual_means, load_clean_grid, write_bucketed_grid
from tests.oracle import plan_text, spark_rows


def test_means_of_a_bucketed_grid(spark, data_root, tmp_path):
    clean = load_clean_grid(spark, f"{data_root}/odd")
    stored = write_bucketed_grid(clean, str(tmp_path / "grid"), f"clean_grid_{uuid.uuid4().hex[:8]}", 4)
    means = cell_annual_means(stored)
    assert "Exchange" not in plan_text(means) and spark_rows(means) == spark_rows(cell_annual_means(clean))
