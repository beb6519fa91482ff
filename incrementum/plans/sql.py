"""Reference SQL kept beside the jobs.

A job's reference SQL states, in plain SQL over tables named like the inputs,
what the job of the same name returns with default parameters. It is either a
`<job>.sql` file in this folder or a top-level `<JOB>_SQL` constant in the
plans module that holds the job (those share common table expressions, such
as the modelling table, by composition). The test suite runs it on DuckDB and
compares the rows with the Spark job's.
"""

from __future__ import annotations

import importlib
from pathlib import Path

HERE = Path(__file__).resolve().parent

MODULES = (
    "incrementum.plans.cohorts",
    "incrementum.plans.exploration",
    "incrementum.plans.features",
    "incrementum.plans.propensity",
    "incrementum.plans.matching",
    "incrementum.plans.diagnostics",
    "incrementum.plans.lift",
    "incrementum.plans.budget",
    "incrementum.plans.planning",
    "incrementum.plans.validation",
    "incrementum.plans.completeness",
    "incrementum.sources.ingest",
    "incrementum.sources.crm",
    "incrementum.sources.user_csv",
)


def _constants() -> dict[str, str]:
    found: dict[str, str] = {}
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and not attr.endswith("_CTE") and isinstance(value, str) and attr.isupper():
                found[attr[: -len("_SQL")].lower()] = value
    return found


def reference_sql(name: str) -> str:
    path = HERE / f"{name}.sql"
    if path.exists():
        return path.read_text()
    return _constants()[name]


def reference_sql_names() -> list[str]:
    names = {p.stem for p in HERE.glob("*.sql")}
    names.update(_constants())
    return sorted(names)
