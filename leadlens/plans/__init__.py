"""Table-level jobs: each reads the Parquet tables of one folder and returns a DataFrame."""

from importlib import resources


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the job of that name returns, for testing it."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
