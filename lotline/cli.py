"""Command-line interface. See ``python -m lotline --help``."""

import argparse
import logging
import os
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

from lotline.catalog import QUERIES
from lotline.layers.gold import gold_job
from lotline.layers.silver import SILVER_JOB
from lotline.plans.definitions import load_definitions
from lotline.plans.jobs import run_jobs
from lotline.session import build_session
from lotline.sinks.files import write_files


def get_job_variables(env: Mapping[str, str]) -> dict[str, str]:
    """Build job variables from the environment: layer root paths and PostgreSQL connection settings.

    Pass credentials through the environment, since command-line arguments are visible to other users.
    """
    env_keys = {
        "raw": "RAW",
        "silver": "SILVER",
        "gold": "GOLD",
        "database_user": "DB_USER",
        "database_password": "DB_PASSWORD",
    }
    variables = {
        name: env[env_key] for name, env_key in env_keys.items() if env_key in env
    }
    if "DB_NAME" in env:
        address = f"{env.get('DB_HOST', 'localhost')}:{env.get('DB_PORT', '5432')}"
        variables["database_url"] = (
            f"jdbc:postgresql://{address}/{env['DB_NAME']}?reWriteBatchedInserts=true"
        )
    return variables


def read_env_file(path: Path) -> dict[str, str]:
    """Parse the ``NAME=value`` lines of a file. Return an empty dict if the file does not exist."""
    text = path.read_text(encoding="utf-8") if path.is_file() else ""
    return {
        name: value.strip().strip("'\"")
        for name, value in re.findall(r"(?m)^(?:export )?(\w+) *=(.*)$", text)
    }


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotline", description="Check, clean and model real-estate listings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    job_parser = argparse.ArgumentParser(add_help=False)
    for layer in ("raw", "silver", "gold"):
        job_parser.add_argument(
            f"--{layer}", help=f"root of the {layer} layer; by default ${layer.upper()}"
        )
    job_parser.add_argument(
        "--day", help="the load day as yyyy-MM-dd; by default today in UTC"
    )
    job_parser.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other variable",
    )

    subparsers.add_parser(
        "silver", parents=[job_parser], help="check and clean a CSV delivery"
    )
    gold_parser = subparsers.add_parser(
        "gold", parents=[job_parser], help="build the star in a folder or at a JDBC URL"
    )
    gold_parser.add_argument(
        "--grain",
        choices=["listing", "version"],
        default="listing",
        help="what one property is",
    )
    run_parser = subparsers.add_parser(
        "run", parents=[job_parser], help="run job definitions"
    )
    run_parser.add_argument(
        "definitions", help="a JSON or YAML file, or a folder of them"
    )

    subparsers.add_parser("list", help="list the ready-made queries")
    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if any job failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return 0
    if args.command == "query":
        result_df = QUERIES[args.name](build_session(), args.data_dir)
        if args.output:
            print(f"{write_files(result_df, args.output)} rows written")
        else:
            result_df.show()
        return 0
    return _run_jobs(args)


def _run_jobs(args: argparse.Namespace) -> int:
    overrides = {
        name: getattr(args, name)
        for name in ("raw", "silver", "gold", "day")
        if getattr(args, name)
    }
    env = {**read_env_file(Path(".env")), **os.environ}
    variables = {**get_job_variables(env), **overrides, **dict(args.set)}
    if args.command == "run":
        jobs = load_definitions(args.definitions)
    elif args.command == "gold":
        jobs = [
            gold_job(
                args.grain, to_database=variables.get("gold", "").startswith("jdbc:")
            )
        ]
    else:
        jobs = [SILVER_JOB]

    reports = run_jobs(build_session(), jobs, variables)
    for report in reports:
        rows_suffix = "" if report.error else f", {report.rows_written} rows written"
        print(
            f"{report.job_name}: {report.status} after {report.seconds:.1f} s{rows_suffix}"
        )
    return int(any(report.error for report in reports))
