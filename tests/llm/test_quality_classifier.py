import numpy as np
import pytest

from loupe.llm.quality_classifier import dual_coordinate_descent, fit_quality_model
from tests.helpers import table
from tests.llm.corpus import create_documents_df, generate_text

SCHEMA = "text string, quality int"


def generate_low_quality_text(seed: int) -> str:
    text = generate_text(seed, 60)
    return (
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 60,
    )[seed % 3]


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(80, 2))
    y = np.sign(x @ [2, -1] + 0.5 + rng.normal(size=80))
    weights = dual_coordinate_descent(
        [(np.arange(2), row) for row in x], y > 0, 2, cost=0.5, seed=1
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2.5, 2.5, 41)] * 3), axis=-1).reshape(
        -1, 3
    )

    def objective(w: np.ndarray) -> np.ndarray:
        return (w * w).sum(axis=1) / 2 + 0.5 * np.maximum(
            1 - y * (w[:, :2] @ x.T + w[:, 2:]), 0
        ).sum(axis=1)

    assert objective(weights[None])[0] <= 1.01 * objective(grid).min()


def test_classifies_held_out_texts_and_scores_edge_case_rows(spark):
    train_rows = [(generate_text(n, 60), 1) for n in range(200)] + [
        (generate_low_quality_text(n), 0) for n in range(200, 290)
    ]
    train_rows += [
        (None, 1),
        (generate_low_quality_text(1), None),
        (generate_text(1, 9), 7),
        train_rows[0],
    ]
    model = fit_quality_model(
        table(spark, SCHEMA, *train_rows).selectExpr("*", "'extra' AS good"),
        bits=16,
        max_rows=250,
    )
    test_rows = [(n, generate_text(n, 60)) for n in range(1000, 1030)] + [
        (n, generate_low_quality_text(n)) for n in range(2000, 2030)
    ]
    test_rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, generate_text(5, 50_000)),
        test_rows[0],
    ]
    result = model.score(create_documents_df(spark, test_rows, ["score"])).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(test_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        min(scores[n] for n in (None, *range(1000, 1030)))
        > 0.7
        > 0.3
        > max(scores[n] for n in range(2000, 2030))
    )
    assert scores[1] == scores[2] == scores[3]
    refit_model = fit_quality_model(
        table(spark, SCHEMA, *train_rows[::-1]).repartition(3), bits=16, max_rows=250
    )
    assert np.array_equal(refit_model.weights, model.weights)


@pytest.mark.parametrize(
    ("rows", "share"), [([], 1 / 2), ([("one text", 1), ("another", 1)], 3 / 4)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, rows, share):
    model = fit_quality_model(table(spark, SCHEMA, *rows), bits=8)
    assert model.score(
        create_documents_df(spark, [(1, "one text")])
    ).first().score == pytest.approx(share)
    assert model.score(create_documents_df(spark, [])).collect() == []
