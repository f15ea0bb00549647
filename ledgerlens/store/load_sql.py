"""Reference SQL for the change-batch collapse, for DuckDB over the raw tables."""

from __future__ import annotations

# Newest version of each charge id in the change batch, verbatim repeats removed.
LATEST_CHARGE_VERSIONS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM charge_updates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1
"""
