"""Detection and redaction of personally identifiable information (PII), using only DataFrame operations.

High-recall regexes generate overlapping candidate spans. Gradient-boosted trees score each span on its format and
context, and a threshold per PII kind, calibrated on held-out examples, selects the spans to redact. Spans in the
standard format for their kind are always redacted.
"""

from loupe.llm.pii.candidates import KINDS
from loupe.llm.pii.examples import seed_examples, seed_model
from loupe.llm.pii.model import SpanModel, fit_span_model
from loupe.llm.pii.redaction import redact_personal_data

__all__ = [
    "KINDS",
    "SpanModel",
    "fit_span_model",
    "redact_personal_data",
    "seed_examples",
    "seed_model",
]
