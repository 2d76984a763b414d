"""Built-in jobs that run against a folder of source tables.

Each job takes ``(spark, folder)`` and returns a DataFrame. Timestamps and other options are keyword
arguments with defaults. Jobs that write tables accept a ``target`` folder, which defaults to a new
folder under ``spark.checkpoint.dir``.

Jobs that can be expressed in SQL have a reference query of the same name in the ``sql`` folder.
These queries target DuckDB in UTC and favor clarity over speed. The tests compare each job's output
with that of its reference query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

_SQL_FOLDER = resources.files(__name__) / "sql"
_INCLUDE_PREFIX = "-- include: "


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "common"
    ]
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_expected_sql(name: str) -> bool:
    return _SQL_FOLDER.joinpath(f"{name}.sql").is_file()


def read_expected_sql(name: str) -> str:
    """Read a job's reference SQL and resolve its includes."""
    return resolve_includes(_SQL_FOLDER.joinpath(f"{name}.sql").read_text("utf-8"))


def resolve_includes(sql: str) -> str:
    """Replace include directives with the shared SQL fragments they reference."""
    return "\n".join(
        (
            read_expected_sql(line.removeprefix(_INCLUDE_PREFIX))
            if line.startswith(_INCLUDE_PREFIX)
            else line
        )
        for line in sql.splitlines()
    )
