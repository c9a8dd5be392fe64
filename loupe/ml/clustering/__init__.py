"""Clustering of standardised rows, and cluster quality metrics."""

from loupe.ml.clustering.k_means import NearestCentre, kmeans
from loupe.ml.clustering.points import Clusters, Points
from loupe.ml.clustering.silhouettes import partition_silhouettes, silhouette
from loupe.ml.clustering.sweep import Sweep, choose_k, k_sweep
from loupe.ml.clustering.validity import (
    calinski_harabasz,
    cluster_validity,
    davies_bouldin,
)
from loupe.ml.clustering.ward import WardTree, ward_hierarchy
from loupe.ml.clustering.ward_cuts import ward_cut

__all__ = [
    "Clusters",
    "NearestCentre",
    "Points",
    "Sweep",
    "WardTree",
    "calinski_harabasz",
    "choose_k",
    "cluster_validity",
    "davies_bouldin",
    "k_sweep",
    "kmeans",
    "partition_silhouettes",
    "silhouette",
    "ward_cut",
    "ward_hierarchy",
]
