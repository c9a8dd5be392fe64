"""Downloaded source files: fingerprinting and storage of validated copies."""

from loupe.plans.downloads.provenance import source_fingerprints, source_refresh

__all__ = ["source_fingerprints", "source_refresh"]
