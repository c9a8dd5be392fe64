"""Feature preparation, supervised models and model selection. Fitted models are Spark ML pipelines."""

from loupe.ml import clustering
from loupe.ml.features import (
    fit_imputer,
    fit_one_hot,
    fit_preprocessor,
    fit_scaler,
    impute_median,
    one_hot,
    prepare_features,
    prepared_columns,
    select_k_best,
    standardize,
)
from loupe.ml.linear import Logistic, Ridge
from loupe.ml.pca import fit_principal_axes, pca_project
from loupe.ml.stages import load_model, model_exists, save_and_verify, save_model
from loupe.ml.svm import KernelSvm

__all__ = [
    "KernelSvm",
    "Logistic",
    "Ridge",
    "clustering",
    "fit_imputer",
    "fit_one_hot",
    "fit_preprocessor",
    "fit_principal_axes",
    "fit_scaler",
    "impute_median",
    "load_model",
    "model_exists",
    "one_hot",
    "pca_project",
    "prepare_features",
    "prepared_columns",
    "save_and_verify",
    "save_model",
    "select_k_best",
    "standardize",
]
