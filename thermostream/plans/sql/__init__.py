"""DuckDB statements of the batch reports, used to check the Spark jobs.

``telemetry_views.sql`` defines the shared steps (parsed messages, bronze,
quarantine, sensors, silver, alarms) as common table expressions over tables
named ``messages``, ``devices``, ``sensor_types`` and ``locations``; each
``<report>.sql`` is one query over them.
"""

from __future__ import annotations

from importlib.resources import files


def _text(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "telemetry_views.sql"
    )


def with_views(query: str) -> str:
    """A query over the shared steps, made into one complete statement."""
    return f"{_text('telemetry_views')}\nSELECT * FROM (\n{query}\n) AS report"


def statement(name: str) -> str:
    """The complete DuckDB statement of one report."""
    return with_views(_text(name))
