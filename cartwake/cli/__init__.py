"""Run streaming jobs, batch jobs and reports. Configure Spark through `spark-submit`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from cartwake.cli import batch, reports, streams
from cartwake.scratch import temporary_steps


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the command's handler as `run`."""
    parser = ArgumentParser(prog="cartwake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (streams, batch, reports):
        for command in module.COMMANDS:
            subparser = subparsers.add_parser(
                command.name, help=command.purpose, description=command.purpose
            )
            subparser.set_defaults(run=command.run)
            for add_arguments in command.settings:
                add_arguments(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Job errors propagate, so the process exits with a non-zero status."""
    arguments = build_parser().parse_args(argv)
    with temporary_steps():
        arguments.run(arguments)
