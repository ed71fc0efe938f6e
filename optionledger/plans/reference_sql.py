"""Reference SQL of the queries, for checking them against an independent engine.

Each ``sql/<query>.sql`` file is the final SELECT of one query; it runs after
the WITH clause of ``sql/costing_pipeline.sql``, which states every stage of
the costing run over tables named option_sales, option_costs and
vehicle_lines. The run date in the SQL is the library's default run date.
"""

from __future__ import annotations

from importlib import resources

PIPELINE = "costing_pipeline"


def _sql_dir():
    return resources.files("optionledger.plans").joinpath("sql")


def reference_sql(name: str) -> str:
    folder = _sql_dir()
    base = folder.joinpath(f"{PIPELINE}.sql").read_text(encoding="utf-8")
    tail = folder.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return f"{base}\n{tail}"


def reference_sql_texts() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(
        p.name[:-4] for p in _sql_dir().iterdir() if p.name.endswith(".sql") and p.name != f"{PIPELINE}.sql"
    )
    return {name: reference_sql(name) for name in names}
