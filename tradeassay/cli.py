"""The command line: list the plans, or run one on a folder of tables."""

import argparse
import datetime as dt
import difflib
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame

from tradeassay.plans.catalog import discover_plans
from tradeassay.plans.outputs import Outputs
from tradeassay.session import build_session
from tradeassay.sources.storage import MissingInputError


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    plans = discover_plans()
    parser = _build_argument_parser()
    args = parser.parse_args(argv)
    if args.plan is None:
        print(format_plan_overview(plans))
        return 0
    if args.plan not in plans:
        suggestions = ", ".join(difflib.get_close_matches(args.plan, plans)) or "none"
        parser.error(
            f"there is no plan called {args.plan}; similar names: {suggestions}"
        )
    plan = plans[args.plan]
    try:
        settings = parse_settings(plan, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    if args.describe:
        print(description(plan, settings))
        return 0
    if args.data is None:
        parser.error("--data is required to run a plan")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tradeassay").setLevel(logging.INFO)
    try:
        result_df = _run_plan(plan, args.data, args.output, settings)
    except (MissingInputError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    if args.show:
        result_df.show(args.show)
    return 0


def format_plan_overview(plans: Mapping[str, Callable]) -> str:
    """List all plans grouped by module, each with the first line of its docstring."""
    lines = []
    for module, group in groupby(plans.values(), key=lambda plan: plan.__module__):
        lines.append(f"\n{module.rpartition('.')[2]}:")
        lines += (
            f"  {plan.__name__:29}{inspect.getdoc(plan).splitlines()[0]}"
            for plan in group
        )
    return "\n".join(lines).lstrip()


def description(plan: Callable, settings: Mapping[str, object]) -> str:
    """Format the plan's docstring and settings, using the names that ``--set`` accepts."""
    lines = [f"  {name} = {value}" for name, value in _flatten_settings(settings)]
    return "\n".join([inspect.getdoc(plan), "", "Settings:", *(lines or ["  none"])])


def parse_settings(plan: Callable, overrides: Sequence[str]) -> dict[str, object]:
    """Return the plan's keyword-only defaults with each ``name.field=value`` override applied."""
    parameters = inspect.signature(plan).parameters.values()
    settings = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    for override in overrides:
        path, separator, text = override.partition("=")
        name, *subpath = path.split(".")
        if not separator or name not in settings:
            raise ValueError(
                f"cannot set {override!r}; the settings are: {', '.join(settings)}"
            )
        settings[name] = _apply_override(settings[name], subpath, text)
    return settings


def _build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradeassay",
        description=__doc__,
        fromfile_prefix_chars="@",
        epilog="@FILE reads further arguments from a file, one per line.",
    )
    parser.add_argument(
        "plan", nargs="?", help="the plan to run; leave out to list them all"
    )
    parser.add_argument(
        "--describe", action="store_true", help="show its purpose and settings"
    )
    parser.add_argument("--data", help="the folder that holds the input tables")
    parser.add_argument("--output", help="the folder to save the plan's outputs in")
    parser.add_argument(
        "--show", type=int, default=20, help="the number of result rows to print"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the plan, like threshold=40 or weights.pricing=0.3",
    )
    return parser


def _run_plan(
    plan: Callable, data_dir: str, output_dir: str | None, settings: Mapping
) -> DataFrame:
    """Run the plan and return its result.

    If ``output_dir`` is set and the plan does not accept it, save the result under the plan's name.
    """
    spark = build_session(f"tradeassay {plan.__name__}")
    if "output_dir" in inspect.signature(plan).parameters:
        return plan(spark, data_dir, output_dir, **settings)
    result_df = plan(spark, data_dir, **settings)
    if output_dir is None:
        return result_df
    return Outputs(spark, plan.__name__, output_dir).table(plan.__name__, result_df)


def _flatten_settings(
    settings: Mapping[str, object], prefix: str = ""
) -> Iterator[tuple[str, object]]:
    for name, value in settings.items():
        if is_dataclass(value):
            yield from _flatten_settings(vars(value), f"{prefix}{name}.")
        else:
            yield prefix + name, value


def _apply_override(current: object, path: Sequence[str], text: str) -> object:
    if not path:
        return _parse_setting_value(current, text)
    name, *subpath = path
    if isinstance(current, Mapping) and not subpath:
        return {
            **current,
            tuple(name.split(",")) if "," in name else name: json.loads(text),
        }
    if not is_dataclass(current) or name not in (
        field.name for field in fields(current)
    ):
        raise ValueError(f"{type(current).__name__} has no setting called {name}")
    return replace(
        current, **{name: _apply_override(getattr(current, name), subpath, text)}
    )


def _parse_setting_value(default: object, text: str) -> object:
    """Parse text as the default's type: string, date, boolean, number or tuple (a JSON list)."""
    if default is None or isinstance(default, str):
        return text
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    if isinstance(default, bool):
        return bool(json.loads(text.lower()))
    if isinstance(default, (int, float)):
        return type(default)(text)
    if isinstance(default, tuple):
        items = json.loads(text)
        item_type = type([*default, *items, None][0])
        return tuple(
            item_type(**item) if is_dataclass(item_type) else item_type(item)
            for item in items
        )
    raise ValueError(
        f"name one part of {type(default).__name__} to set, like name.part={text}"
    )
