"""Reference SQL definitions, in DuckDB dialect over the input tables, for the jobs that have one.

They specify a job's expected output without regard for scalability. Tests compare the jobs against them.
"""

from importlib.resources import files


def get_sql_definitions() -> dict[str, str]:
    """Return the SQL definitions keyed by job name."""
    sql_dirs = (
        files(package) / "sql" for package in ("passata.plans", "passata.streaming")
    )
    scripts = (
        script
        for sql_dir in sql_dirs
        for script in sql_dir.iterdir()
        if script.name.endswith(".sql")
    )
    return dict(
        sorted(
            (script.name.removesuffix(".sql"), script.read_text("utf-8"))
            for script in scripts
        )
    )
