"""Command-line interface with a subcommand per job and one for running any report."""

import argparse
import logging
import sys
from collections.abc import Sequence
from typing import NoReturn

from callgauge.cli.batch import add_batch_commands
from callgauge.cli.streams import add_stream_commands
from callgauge.session import get_session


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentParser(
        prog="callgauge", description="API usage monitoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    add_batch_commands(subparsers.add_parser)
    add_stream_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Usage errors exit with code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("callgauge").setLevel(logging.INFO)
    return args.run(get_session(f"callgauge {args.command}"), args) or 0
