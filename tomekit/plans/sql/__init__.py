"""DuckDB SQL stating what queries return, one ``<query>.sql`` file per query.

The SQL runs over views named after the tables (``patients``, ``diagnoses``,
``manual_files`` ...).  Tests compare each query's Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
