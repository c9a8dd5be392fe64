import numpy as np

from loupe.ml import newton
from loupe.ml.blocks import MatrixBlocks


def test_minimize_builds_design_matrix_in_batches_and_converges_on_full_data(spark):
    def build_design_matrix(block):
        if len(block) > 1024:
            raise MemoryError
        train_rows = block[block[:, 2] >= 3000]
        return train_rows[:, :1], train_rows[:, 1]

    blocks = MatrixBlocks(
        spark.range(6000), ["sin(id)", "int(sin(id) > cos(5 * id))", "id"], 6000
    )
    problem = newton.OptimizationProblem(build_design_matrix, np.eye(1), c=1.0)
    newton.minimize(blocks, [problem])
    blocks.release()
    ids, (slope, intercept) = np.arange(3000, 6000), problem.weights
    residuals = 1 / (1 + np.exp(-slope * np.sin(ids) - intercept)) - (
        np.sin(ids) > np.cos(5 * ids)
    )
    np.testing.assert_allclose(
        [residuals @ np.sin(ids) + slope, residuals.sum()], 0, atol=1e-5
    )
