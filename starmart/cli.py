"""Command-line interface with one subcommand per ETL stage, and ``run`` for all other jobs."""

import inspect
import json
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from starmart.config import ConfigError, Deployment, read_deployment
from starmart.incremental.sync import SyncedZone
from starmart.jobs import Job, discover_jobs
from starmart.plans.etl import run_etl, resolve_star, transform
from starmart.plans.ingest import ingest
from starmart.plans.payroll_star import FACT_PAYROLL, PAYROLL_STAR
from starmart.plans.star import Star
from starmart.progress import NO_OP_PROGRESS, Progress, PersistentProgress
from starmart.quality.totals import diff_fact_tables
from starmart.scratch import materialize_and_count
from starmart.session import build_session
from starmart.sources.stores import CatalogStore, FolderStore
from starmart.warehouse.loading import LoadOutcome, load_warehouses, prepare_targets
from starmart.warehouse.promotion import promote
from starmart.warehouse.retention import prune_staging


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except ConfigError as error:
        parser.error(str(error))


def _run_ingest(options: Namespace) -> None:
    """Ingest the source files into the raw zone."""
    deployment = _load_deployment(options)
    _print_json(ingest(deployment.deliveries, deployment.raw))


def _run_sync(options: Namespace) -> None:
    """Incrementally sync a zone with the source files, reading only those that changed."""
    synced_zone = SyncedZone(
        _load_deployment(options).deliveries, FolderStore(build_session(), options.zone)
    )
    _print_json(
        dict(sorted(synced_zone.sync().groupBy("change_kind").count().collect()))
    )


def _run_transform(options: Namespace) -> None:
    """Build the star schema from the raw zone and publish it."""
    deployment = _load_deployment(options)
    _print_json(
        transform(
            resolve_star(deployment.raw, deployment.extra_columns),
            deployment.raw,
            deployment.transformed,
        )
    )


def _run_prepare(options: Namespace) -> None:
    """Create empty staging tables for the warehouses that are loaded by column position."""
    deployment = _load_deployment(options)
    prepare_targets(_resolve_star_schema(deployment), deployment.targets)


def _load(options: Namespace) -> int:
    """Load the published star schema into the warehouses and promote it."""
    deployment = _load_deployment(options)
    outcomes = load_warehouses(
        _resolve_star_schema(deployment),
        deployment.transformed,
        deployment.targets,
        keep_going=options.keep_going,
        force=options.force,
        progress=_build_progress_tracker(options),
    )
    _print_json([asdict(outcome) for outcome in outcomes])
    return _get_exit_code(outcomes)


def _run_etl(options: Namespace) -> int:
    """Ingest, transform and load in one run."""
    deployment = _load_deployment(options)
    report = run_etl(
        deployment.deliveries,
        deployment.raw,
        deployment.transformed,
        deployment.targets,
        keep_going=options.keep_going,
        force=options.force,
        extra_columns=deployment.extra_columns,
        progress=_build_progress_tracker(options),
    )
    _print_json(asdict(report))
    return _get_exit_code(report.loads)


def _compare(options: Namespace) -> int:
    """Reconcile each warehouse's reporting fact table against the published fact table."""
    deployment = _load_deployment(options)
    fact_name = FACT_PAYROLL.name
    schema = FACT_PAYROLL.schema
    published_df = deployment.transformed.read(fact_name, schema)
    exit_code = 0
    for target in deployment.targets:
        if target.reported_from is None:
            continue
        renamed_df = (
            published_df.withColumnsRenamed(target.layout.columns)
            if target.layout
            else published_df
        )
        warehouse_df = target.reported_from.read(
            target.table_name(fact_name), renamed_df.schema
        ).toDF(*schema.names)
        diff_df, diff_count = materialize_and_count(
            diff_fact_tables(published_df, warehouse_df)
        )
        print(f"{target.name}: differences in {diff_count} pairs of year and agency")
        if diff_count:
            diff_df.show()
            exit_code = 1
    return exit_code


def _run_promote(options: Namespace) -> None:
    """Promote a staged batch, either to roll back a warehouse or to release a batch that was held back."""
    deployment = _load_deployment(options)
    edw_targets = {
        target.name: target for target in deployment.targets if target.edw is not None
    }
    if (target := edw_targets.get(options.target)) is None:
        raise ConfigError(
            f"{options.deployment} has no target {options.target} with an EDW."
        )
    _print_json(
        promote(
            _resolve_star_schema(deployment), target.store, target.edw, options.batch
        )
    )


def _run_prune(options: Namespace) -> None:
    """Drop older batches from staging. The staging stores must be catalog databases."""
    deployment = _load_deployment(options)
    stores = {
        target.name: target.store for target in deployment.targets if target.has_batches
    }
    if options.target:
        if unknown := set(options.target) - stores.keys():
            raise ConfigError(
                f"{options.deployment} has no target {', '.join(sorted(unknown))} with batches."
            )
        stores = {name: stores[name] for name in options.target}
    if unsupported := [
        name for name, store in stores.items() if not isinstance(store, CatalogStore)
    ]:
        raise ConfigError(
            f"Nothing was pruned: the staging of {', '.join(unsupported)} is no catalog database."
        )
    _print_json(
        {
            name: prune_staging(_resolve_star_schema(deployment), store, options.keep)
            for name, store in stores.items()
        }
    )


def _list_jobs(options: Namespace) -> None:
    """List the available jobs and their options."""
    for name, job in discover_jobs().items():
        print(
            name,
            *(f"[{option_name}=...]" for option_name in _get_job_option_names(job)),
        )
        print("   ", inspect.getdoc(job).splitlines()[0])


def _run(options: Namespace) -> None:
    """Run a job on a folder of raw tables."""
    job = discover_jobs()[options.job]
    job_options = dict(options.settings)
    if unknown := job_options.keys() - _get_job_option_names(job):
        raise ConfigError(f"{options.job} has no option {', '.join(sorted(unknown))}.")
    spark = build_session()
    result_df = job(spark, options.data_dir, **job_options)
    if options.output:
        _print_json(
            {
                options.job: FolderStore(spark, options.output, options.format).replace(
                    options.job, result_df
                )
            }
        )
    else:
        result_df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("starmart", description="A payroll warehouse on PySpark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=list(parents),
        )
        subparser.set_defaults(command=handler)
        return subparser

    deployment_parent = ArgumentParser(add_help=False)
    deployment_parent.add_argument("deployment", help="a TOML file with all locations")
    load_parent = ArgumentParser(add_help=False)
    load_parent.add_argument(
        "--keep-going",
        action="store_true",
        help="go on with the other loads after a failed one",
    )
    load_parent.add_argument(
        "--force",
        action="store_true",
        help="let an empty or short fact replace a fuller one",
    )
    load_parent.add_argument(
        "--progress-dir",
        help="a folder for this run alone; give it again to resume the run",
    )

    add_command("etl", _run_etl, deployment_parent, load_parent)
    add_command("ingest", _run_ingest, deployment_parent)
    add_command("sync", _run_sync, deployment_parent).add_argument(
        "--zone", required=True, help="a folder for the synced tables alone"
    )
    add_command("transform", _run_transform, deployment_parent)
    add_command("prepare", _run_prepare, deployment_parent)
    add_command("load", _load, deployment_parent, load_parent)
    add_command("compare", _compare, deployment_parent)
    promote_parser = add_command("promote", _run_promote, deployment_parent)
    promote_parser.add_argument(
        "--target", required=True, help="the warehouse's name in the deployment"
    )
    promote_parser.add_argument(
        "--batch", type=int, required=True, help="the id of the staged batch"
    )
    prune_parser = add_command("prune", _run_prune, deployment_parent)
    prune_parser.add_argument(
        "--target",
        action="append",
        help="prune only this warehouse; may be given several times",
    )
    prune_parser.add_argument(
        "--keep", type=int, required=True, help="how many of the newest batches stay"
    )
    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of those that the command jobs lists",
    )
    run_parser.add_argument("data_dir", help="the folder of raw tables")
    run_parser.add_argument(
        "settings",
        nargs="*",
        type=_parse_job_option,
        metavar="option=value",
        help="options of the job",
    )
    run_parser.add_argument(
        "--output",
        help="a folder to store the result in, instead of showing its first rows",
    )
    run_parser.add_argument(
        "--format",
        default="parquet",
        help="the format to store it in (default: %(default)s)",
    )
    return parser


def _parse_job_option(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` option as TOML (e.g. a number, timestamp or list), falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _get_job_option_names(job: Job) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.kind == parameter.KEYWORD_ONLY
    ]


def _load_deployment(options: Namespace) -> Deployment:
    return read_deployment(build_session(), options.deployment)


def _resolve_star_schema(deployment: Deployment) -> Star:
    """Return the star schema, reading the raw zone only if undeclared columns must be discovered."""
    return (
        resolve_star(deployment.raw, extra_columns=True)
        if deployment.extra_columns
        else PAYROLL_STAR
    )


def _build_progress_tracker(options: Namespace) -> Progress:
    return (
        PersistentProgress(build_session(), options.progress_dir)
        if options.progress_dir
        else NO_OP_PROGRESS
    )


def _get_exit_code(outcomes: Sequence[LoadOutcome]) -> int:
    return 1 if any(outcome.error for outcome in outcomes) else 0


def _print_json(report: object) -> None:
    print(json.dumps(report, indent=2))
