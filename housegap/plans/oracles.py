"""Expected-result SQL (DuckDB dialect) that states what some jobs return, for
testing them over the same input tables registered as views."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Every ``<name>.sql`` beside the jobs in ``housegap/plans``, keyed by name."""
    base = resources.files("housegap") / "plans"
    out = {}
    for f in sorted(base.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
