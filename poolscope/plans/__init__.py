"""Dataset definitions: each function turns input DataFrames into one dataset.

Next to the modules lie ``<dataset>.sql`` files: the same datasets stated as
plain SQL over the input tables (DuckDB dialect), used to check the Spark
plans against an independent engine.  A first line ``-- uses: a, b`` makes the
datasets a and b available to the statement under their names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the datasets that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


# Jobs whose returned rows are another dataset's rows, and that dataset.
RETURNS_DATASET = {"compute_report_job": "cluster_report", "storage_map_job": "cluster_storage",
                   "cluster_tags_stream": "cluster_tags"}


def reference_sql(name: str) -> str:
    """The SQL statement of one dataset (or of the dataset a job returns)."""
    name = RETURNS_DATASET.get(name, name)
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    first, rest = text.split("\n", 1)
    if not first.startswith("-- uses: "):
        return text
    used = [f"{u} AS (\n{reference_sql(u)}\n)" for u in first.removeprefix("-- uses: ").split(", ")]
    return "WITH " + ", ".join(used) + "\n" + rest


def reference_sql_for_all() -> dict[str, str]:
    """SQL for every dataset and job that has one."""
    names = reference_sql_names() + sorted(RETURNS_DATASET)
    return {n: reference_sql(n) for n in names}
