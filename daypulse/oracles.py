"""Reference SQL for checking results with an independent engine.

Each ``<name>.sql`` file in the package states, in plain SQL over the input
tables (``user_pay``, ``user_view``, ``shop_info``, ``feature_requests``), what
the job of the same name returns. Lags are written as lookups of each
(day, offset) pair by equi-join, independent of the window form the jobs use.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}
