"""Plan discovery based on function signatures."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tradeassay import plans


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Map names to this package's public functions that require only ``spark`` and ``data_dir``."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and _is_plan(function):
                plans_by_name[name] = function
    return plans_by_name


def _is_plan(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required_params = [
        param.name for param in parameters if param.default is param.empty
    ]
    return required_params == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")
