"""Plans: DataFrame-to-DataFrame steps from raw tables to reports."""

from importlib import resources as _resources


def reference_sql_names() -> list[str]:
    """Jobs that ship a reference SQL statement (DuckDB dialect, raw tables as views)."""
    folder = _resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one job: the rows it must return, stated independently of the Spark plan."""
    return _resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
