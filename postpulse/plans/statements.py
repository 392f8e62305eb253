"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file reads the stored tables as views named after
them and computes the same rows as the job of that name, by brute force
where that is the clearest statement.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
