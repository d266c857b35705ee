"""Command-line interface: ``python -m hashmark --workspace FOLDER COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from hashmark.football import MODEL_NAME, TABLES
from hashmark.models.registry import STAGES
from hashmark.plans import (
    by_team,
    ingest,
    leaderboards,
    profiles,
    reports,
    serving,
    streams,
    training,
    versions,
)
from hashmark.session import build_session, create_local_df, releasing_scratch
from hashmark.sources.deletion import delete_matching
from hashmark.sources.files import FileFormat, read_file
from hashmark.sources.filesystem import qualify_path
from hashmark.sources.ingest import (
    FORMATS_BY_EXTENSION,
    ingest_directory,
    ingest_file,
    ingest_tree,
)
from hashmark.sources.lines import Inbox
from hashmark.sources.maintenance import compact, measure_storage
from hashmark.streaming.job import parquet_stream
from hashmark.workspace import DATABASE, Workspace

# Stream name -> (job, input table). The table is None for an inbox of CSV files.
STREAMS = {
    "ingest_files": (streams.ingest_files, None),
    "upsert_players": (streams.upsert_players, "player"),
    "team_leaderboards": (streams.team_leaderboards, "player"),
    "team_average_points": (streams.team_average_points, "game_stats"),
    "model_error": (streams.model_error, "game_stats"),
    "request_traffic": (streams.request_traffic, "scoring_requests"),
    "request_drift": (streams.request_drift, "scoring_requests"),
    "score_requests": (streams.score_requests, "scoring_requests"),
    "serve_versions": (streams.serve_versions, "scoring_requests"),
    "serve_production": (streams.serve_production, "scoring_requests"),
}


def discover_jobs(*param_names: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``hashmark.plans`` whose leading parameters match ``param_names``."""
    return {
        name: job
        for module in (
            ingest,
            leaderboards,
            by_team,
            reports,
            profiles,
            training,
            versions,
            serving,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and tuple(inspect.signature(job).parameters)[: len(param_names)] == param_names
    }


TABLE_JOBS = discover_jobs("spark", "source")
LANDING_JOBS = discover_jobs("warehouse", "landing")


def load_folder(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Load every eligible file of a landing folder into a table of its own."""
    ingest_fn = ingest_tree if options.recursive else ingest_directory
    formats_by_extension = FORMATS_BY_EXTENSION if options.by_extension else {}
    return ingest_fn(
        workspace.warehouse,
        options.landing,
        _file_format(options),
        formats_by_extension,
    )


def load_file(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Overwrite a table, or some of its partitions, with the contents of one file."""
    target_args = options.table, options.partition_by, options.merge_columns
    return ingest_file(
        workspace.warehouse, options.path, _file_format(options), *target_args
    )


def compact_table(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Compact a table's small files and report the resulting file count and size per partition."""
    if not workspace.warehouse.restore(options.table):
        raise LookupError(f"There is no table {options.table}")
    compact(workspace.warehouse, options.table)
    rows = sorted(
        (name, *stats)
        for name, stats in measure_storage(workspace.warehouse, options.table)[
            0
        ].items()
    )
    return create_local_df(
        workspace.spark,
        rows,
        {"partition": "string", "n_files": "bigint", "n_bytes": "bigint"},
    )


def delete_rows(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Delete the rows of a partitioned table that match a file of keys, and report deletions per partition."""
    keys = read_file(workspace.spark, options.keys, _file_format(options))
    n_deleted = delete_matching(workspace.warehouse, options.table, keys)
    return create_local_df(
        workspace.spark,
        sorted(n_deleted.items()),
        {"partition": "string", "n_deleted": "bigint"},
    )


def show_game_log(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Show a team's player game log from the tables written by the team_game_log job."""
    return by_team.get_game_log(workspace.warehouse, options.team)


def run_landing_job(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Load one of the known football deliveries from a landing folder."""
    return LANDING_JOBS[options.job](workspace.warehouse, options.landing)


def run_sql(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query against the workspace's tables."""
    workspace.warehouse.register_missing()
    workspace.spark.catalog.setCurrentDatabase(workspace.warehouse.database)
    return workspace.spark.sql(options.query)


def run_job(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Run one of the football jobs."""
    job = TABLE_JOBS[options.job]
    writes_output = "into" in inspect.signature(job).parameters
    return job(
        workspace.spark,
        options.source or workspace,
        **({"into": workspace} if writes_output else {}),
    )


def move_version(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Transition a model version to a registry stage."""
    workspace.models.set_stage(options.model, options.version, options.stage)
    return workspace.models.versions.read().orderBy("model_name", "version_no")


def run_stream(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table as files arrive in a folder."""
    job, table = STREAMS[options.job]
    if table is None:
        landing, _, subfolder = qualify_path(workspace.spark, options.inbox).rpartition(
            "/"
        )
        source = Inbox(landing, subfolder)
    else:
        source = parquet_stream(workspace.spark, options.inbox, TABLES[table])
    return job(source, workspace, follow=not options.once)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hashmark")
    parser.add_argument(
        "--workspace", required=True, help="folder or URI for tables and models"
    )
    parser.add_argument(
        "--database", default=DATABASE, help="catalog database of the tables"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    parser.add_argument(
        "--clean-up",
        action="store_true",
        help="delete this run's scratch and replaced folders",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Callable, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **kwargs
        )
        subparser.set_defaults(action=action)
        return subparser

    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--format",
        default="csv",
        help="csv, json, jsonl, text, parquet, orc or another format",
    )
    format_parser.add_argument("--separator", default=",")
    format_parser.add_argument(
        "--header", action=argparse.BooleanOptionalAction, default=True
    )
    format_parser.add_argument(
        "--infer-types", action=argparse.BooleanOptionalAction, default=True
    )
    ingest_parser = add_command("ingest", load_folder, parents=[format_parser])
    ingest_parser.add_argument("landing")
    ingest_parser.add_argument(
        "--recursive",
        action="store_true",
        help="take subfolders too, and report on every file",
    )
    ingest_parser.add_argument(
        "--by-extension",
        action="store_true",
        help="read *.json as JSON lines and *.txt as text",
    )
    load_parser = add_command("load", load_file, parents=[format_parser])
    load_parser.add_argument("path")
    load_parser.add_argument(
        "--table", help="by default the file's name up to the first dot"
    )
    load_parser.add_argument(
        "--partition-by",
        help="replace only the values of this column that the file holds",
    )
    load_parser.add_argument(
        "--merge-columns",
        action="store_true",
        help="let those partitions add or lack columns",
    )

    delete_parser = add_command("delete", delete_rows, parents=[format_parser])
    delete_parser.add_argument("table")
    delete_parser.add_argument(
        "keys",
        help="file with some of the table's columns; a row must match in all of them",
    )

    add_command("compact", compact_table).add_argument("table")
    add_command("sql", run_sql).add_argument("query")
    add_command("games", show_game_log).add_argument("team", help="a code such as SF")

    def add_job_command(
        name: str, action: Callable, jobs: Mapping[str, Callable]
    ) -> argparse.ArgumentParser:
        jobs_help = "\n".join(
            f"  {key}\n      {job.__doc__.splitlines()[0]}" for key, job in jobs.items()
        )
        subparser = add_command(
            name,
            action,
            epilog=jobs_help,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.add_argument("job", choices=jobs, metavar="JOB")
        return subparser

    add_job_command("receive", run_landing_job, LANDING_JOBS).add_argument("landing")
    run_parser = add_job_command("run", run_job, TABLE_JOBS)
    run_parser.add_argument(
        "--source", help="read <table>.parquet from this folder, not the workspace"
    )

    stream_parser = add_job_command(
        "stream", run_stream, {name: job for name, (job, _) in STREAMS.items()}
    )
    stream_parser.add_argument(
        "inbox", help="folder of arriving files: CSV for ingest_files, else Parquet"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop after the files that are waiting"
    )

    stage_parser = add_command("stage", move_version)
    stage_parser.add_argument("version", type=int)
    stage_parser.add_argument("stage", choices=STAGES)
    stage_parser.add_argument("--model", default=MODEL_NAME)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hashmark").setLevel(logging.INFO)
    workspace = Workspace(
        build_session(options.master),
        options.workspace,
        options.database,
        options.clean_up,
    )
    with releasing_scratch(workspace.spark) if options.clean_up else nullcontext():
        try:
            result = options.action(workspace, options)
        except (FileNotFoundError, LookupError, ValueError) as error:
            raise SystemExit(f"hashmark: {error}") from error
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows, truncate=60)


def _file_format(options: argparse.Namespace) -> FileFormat:
    return FileFormat(
        options.format, options.header, options.infer_types, options.separator
    )
