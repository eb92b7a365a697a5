"""Detect license notices by measuring how well known license templates compress them."""

from shopmood.llm.licenses.scanning import license_notices, scan_licenses
from shopmood.llm.licenses.templates import TEMPLATES, TERMS, Template

__all__ = ["TEMPLATES", "TERMS", "Template", "license_notices", "scan_licenses"]
