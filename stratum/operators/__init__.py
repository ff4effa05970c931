"""Reusable DataFrame -> DataFrame operators.

Operators take column names and know nothing about customers or products; the
warehouse models in ``stratum.plans`` compose them.
"""
