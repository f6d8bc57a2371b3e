"""Plain DuckDB SQL, one file per job, stating what the job returns.

Each file runs over the lake's tables registered as views under their table names
(``silver_posts``, ``gold_counts``); the tests compare every job with its file.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
