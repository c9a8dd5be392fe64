"""Fitted pipeline stages and model persistence.

A fitted model is a ``pyspark.ml.PipelineModel`` of :class:`Stage` transformers. It is saved as a single
human-readable JSON manifest. Stages too large for the manifest, such as forests, write to a folder next to it.
"""

import json
from dataclasses import dataclass, fields
from typing import ClassVar, Self

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from loupe.errors import ModelError
from loupe.functions.sql import quote_identifiers
from loupe.sources import filesystem

_MANIFEST_FILE = "model.json"


@dataclass(eq=False)
class Stage(Transformer):
    """A transformer that stores all of its fitted state in dataclass fields."""

    by_name: ClassVar[dict[str, type["Stage"]]] = {}

    def __init_subclass__(cls) -> None:
        Stage.by_name[cls.__name__] = cls

    def __post_init__(self) -> None:
        super().__init__()
        for field in fields(self):
            if field.type is np.ndarray:
                setattr(self, field.name, np.asarray(getattr(self, field.name)))

    def save_state(self, folder: str) -> dict:
        """Return the state to store in the manifest. Subclasses may also write files to ``folder``."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @classmethod
    def from_state(cls, spark: SparkSession, state: dict, folder: str) -> Self:
        """Restore a stage from the output of :meth:`save_state`."""
        return cls(**state)

    def feature_weights(self, spark: SparkSession) -> np.ndarray | None:
        """Return the per-feature coefficients or importances, or None if the stage has neither."""
        return None


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing one. The manifest is written last."""
    entries = [
        {
            "stage": type(stage).__name__,
            "state": stage.save_state(f"{path}/stage-{index}"),
        }
        for index, stage in enumerate(model.stages)
    ]
    manifest = json.dumps(entries, indent=1, default=lambda array: array.tolist())
    filesystem.write_bytes(spark, f"{path}/{_MANIFEST_FILE}", manifest.encode())


def model_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a saved model exists at ``path``."""
    return filesystem.exists(spark, f"{path}/{_MANIFEST_FILE}")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model. Raise ``ModelError`` if it is missing or corrupt."""
    if not model_exists(spark, path):
        raise ModelError(f"There is no saved model at {path}.")
    try:
        entries = json.loads(filesystem.read_bytes(spark, f"{path}/{_MANIFEST_FILE}"))
        stages = [
            Stage.by_name[entry["stage"]].from_state(
                spark, entry["state"], f"{path}/stage-{index}"
            )
            for index, entry in enumerate(entries)
        ]
    except (ValueError, KeyError, TypeError) as error:
        raise ModelError(f"The saved model at {path} is damaged: {error}") from error
    return PipelineModel(stages)


def save_and_verify(model: PipelineModel, path: str, df: DataFrame) -> PipelineModel:
    """Save a model and return the reloaded copy, after verifying that both give identical output on ``df``."""
    spark = df.sparkSession
    save_model(spark, model, path)
    reloaded_model = load_model(spark, path)
    expected_df = model.transform(df)
    output_struct = f"struct({', '.join(quote_identifiers(name for name in expected_df.columns if name not in df.columns))})"
    comparison_df = reloaded_model.transform(
        expected_df.selectExpr(
            *quote_identifiers(df.columns), f"{output_struct} AS _original"
        )
    )
    (mismatch_count,) = comparison_df.selectExpr(
        f"count_if(NOT ({output_struct} <=> _original))"
    ).first()
    if mismatch_count:
        raise ModelError(
            f"The model saved at {path} gives other results for {mismatch_count:,} rows."
        )
    return reloaded_model
