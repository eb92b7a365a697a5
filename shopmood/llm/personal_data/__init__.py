"""Detect and redact personal data (PII) with weak supervision, using labeling functions instead of manual labels."""

from shopmood.llm.personal_data.detection import (
    find_personal_data,
    fit_span_classifier,
    personal_data,
    redact,
)
from shopmood.llm.personal_data.label_model import SpanClassifier

__all__ = [
    "SpanClassifier",
    "find_personal_data",
    "fit_span_classifier",
    "personal_data",
    "redact",
]
