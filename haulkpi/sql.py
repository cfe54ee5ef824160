"""Reference SQL (DuckDB dialect) for queries whose result it can state.

Each ``<query>.sql`` file sits beside the operator module that computes the
query; tests run it over the same tables registered as views and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    found: dict[str, str] = {}
    for package in ("haulkpi.operators", "haulkpi.plans", "haulkpi.sources"):
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                found[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
