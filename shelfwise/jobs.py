"""Job discovery and command-line parameter parsing."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from shelfwise import queries

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``shelfwise.queries`` that take a ``data_dir``, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_parameter_defaults(job: Job) -> dict[str, object]:
    """Return a job's parameter defaults by name, excluding the session and data directory."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }


def parse_parameters(job: Job, raw_args: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings, inferring each type from the parameter's default. Lists are comma-separated."""
    defaults = get_parameter_defaults(job)
    parsed = {}
    for raw_arg in raw_args:
        name, _, raw_value = raw_arg.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it has: {', '.join(defaults) or 'none'}."
            )
        parsed[name] = _parse_value(defaults[name], raw_value)
    return parsed


def _parse_value(default: object, raw_value: str) -> object:
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(raw_value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if isinstance(default, date):
        return date.fromisoformat(raw_value)
    if isinstance(default, tuple):
        return raw_value.split(",") if raw_value else []
    if isinstance(default, int | float):
        return type(default)(raw_value)
    return raw_value
