"""Registry of built-in jobs by name, for the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loupe import streaming
from loupe.plans import (
    biopsies,
    diamonds,
    downloads,
    images,
    overview,
    penguins,
    shoppers,
    vehicles,
)

_PACKAGES = (
    overview,
    downloads,
    vehicles,
    penguins,
    shoppers,
    biopsies,
    images,
    diamonds,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
