"""Command-line interface: ``python -m portpulse COMMAND --option VALUE ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame

from portpulse.commands import COMMANDS
from portpulse.functions.load import CONGESTED_BYTES, HIGH_BYTES, Thresholds
from portpulse.models.design import NotEnoughData
from portpulse.models.svr import DEFAULT_SETTINGS, NotSettled, SvrSettings
from portpulse.schemas import POLL_SECONDS
from portpulse.session import build_session
from portpulse.streaming.runner import Run

Command = Callable[..., DataFrame | None]

# Parameters of these types expand to one option per field. If none is set, the command's default applies.
_FIELD_OPTIONS = {
    SvrSettings: {
        "cost": (float, f"the kernel regressor's C (default: {DEFAULT_SETTINGS.cost})"),
        "epsilon": (
            float,
            f"the error in log scale that it ignores (default: {DEFAULT_SETTINGS.epsilon})",
        ),
        "gamma": (
            float,
            "its kernel's gamma (default: 1 / the number of inputs that vary)",
        ),
    },
    Thresholds: {
        "high_bytes": (
            int,
            f"bytes per interval from which a port is High (default: {HIGH_BYTES})",
        ),
        "congested_bytes": (
            int,
            f"bytes per interval from which it is Congested (default: {CONGESTED_BYTES})",
        ),
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save the DataFrame it returns."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    try:
        kwargs = _build_command_kwargs(options["command"], options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("portpulse").setLevel(logging.INFO)
    try:
        result = options["command"](build_session(), **kwargs)
    except (NotEnoughData, NotSettled, FileNotFoundError) as error:
        raise SystemExit(f"portpulse: {error}") from error
    if options.get("save"):
        result.write.parquet(options["save"])
    elif result is not None:
        result.show(options["rows"], truncate=False)


def _get_parameter_types(command: Command) -> dict[str, Any]:
    """Return the type of each command parameter except the Spark session, unwrapping optional types."""
    hints = get_type_hints(command)
    names = list(inspect.signature(command).parameters)[1:]
    return {
        name: (
            get_args(hints[name])[0]
            if isinstance(hints[name], UnionType)
            else hints[name]
        )
        for name in names
    }


def _build_command_kwargs(command: Command, options: dict[str, Any]) -> dict[str, Any]:
    kwargs = {}
    for name, param_type in _get_parameter_types(command).items():
        if param_type is Run:
            kwargs[name] = Run(
                options["checkpoint"],
                None if options["once"] else options["poll_seconds"],
            )
        elif param_type not in _FIELD_OPTIONS:
            kwargs[name] = options[name]
        elif overrides := {
            field: options[field]
            for field in _FIELD_OPTIONS[param_type]
            if options[field] is not None
        }:
            kwargs[name] = param_type(**overrides)
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="portpulse", description="Switch-port telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    """Add CLI options for each command parameter except the Spark session."""
    parser.set_defaults(command=command)
    for name, param_type in _get_parameter_types(command).items():
        flag = f"--{name.replace('_', '-')}"
        parameter = inspect.signature(command).parameters[name]
        if param_type is Run:
            parser.add_argument(
                "--checkpoint", required=True, help="folder to resume from after a stop"
            )
            parser.add_argument(
                "--poll-seconds",
                type=float,
                default=POLL_SECONDS,
                help="default: %(default)s",
            )
            parser.add_argument(
                "--once",
                action="store_true",
                help="process what has arrived, then stop",
            )
        elif param_type in _FIELD_OPTIONS:
            for field, (field_type, help_text) in _FIELD_OPTIONS[param_type].items():
                parser.add_argument(
                    f"--{field.replace('_', '-')}", type=field_type, help=help_text
                )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            type_kwargs = (
                {"choices": get_args(param_type)}
                if get_args(param_type)
                else {"type": param_type}
            )
            if parameter.default is parameter.empty:
                parser.add_argument(flag, required=True, **type_kwargs)
            else:
                parser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **type_kwargs,
                )
    if get_type_hints(command)["return"] is DataFrame:
        parser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows of the result to show (default: %(default)s)",
        )
        parser.add_argument(
            "--save", help="write the whole result to this new Parquet folder instead"
        )
