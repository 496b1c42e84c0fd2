"""Brute-force DuckDB SQL reference implementations of selected jobs, used by the tests."""

from importlib import resources


def get_query(job_name: str) -> str:
    """Return the reference query for `job_name`, which reads views named after the tables."""
    return (
        resources.files(__package__)
        .joinpath(f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
