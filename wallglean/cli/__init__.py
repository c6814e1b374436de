"""The `wallglean` command-line interface, with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from wallglean.cli import analysis, changes, images, tracking, walls
from wallglean.session import build_session

COMMANDS = [
    *walls.COMMANDS,
    *changes.COMMANDS,
    *images.COMMANDS,
    *tracking.COMMANDS,
    *analysis.COMMANDS,
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wallglean", description="Turn group walls into a labelled image dataset."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wallglean").setLevel(logging.INFO)
    args.run(build_session(f"wallglean {args.command}", args.master), args)
