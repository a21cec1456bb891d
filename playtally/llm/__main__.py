"""CLI for the corpus jobs: ``python -m playtally.llm JOB --data IN --output OUT``."""

from argparse import ArgumentParser

from playtally import cli
from playtally.jobs import get_module_jobs
from playtally.llm import queries
from playtally.llm.tables import SCHEMAS


def build_parser() -> ArgumentParser:
    """Build a parser with a subcommand per corpus job."""
    return cli.build_parser(
        get_module_jobs(queries), {table: f"--{table}" for table in SCHEMAS}
    )


if __name__ == "__main__":
    cli.main(parser=build_parser())
