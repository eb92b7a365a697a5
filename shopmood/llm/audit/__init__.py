"""Audit the overlap between document filters and what each removes under every possible filter order."""

from shopmood.llm.audit.filters import QUALITY_FILTERS, REPEATED, flag_documents
from shopmood.llm.audit.orders import audit_orders, count_masks

__all__ = [
    "QUALITY_FILTERS",
    "REPEATED",
    "audit_orders",
    "count_masks",
    "flag_documents",
]
