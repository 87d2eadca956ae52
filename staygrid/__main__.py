"""Extract a source, package and apply its models, or run one of the ready-made queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from staygrid.catalog import discover_queries
from staygrid.config import BENCHMARK_TASKS, EXTRACT_CHOICES, ExtractConfig, TaskSpec
from staygrid.datasets.compiled import TaskData
from staygrid.layout import SOURCES
from staygrid.models.package import load_packages, package_baselines
from staygrid.models.site import score_site
from staygrid.operators.sampling import SPLITS
from staygrid.plans.extract import extract, get_written_versions
from staygrid.plans.stages import open_source, prefetch
from staygrid.plans.verification import check_table_integrity
from staygrid.session import build_session
from staygrid.sources.rule_files import RuleFiles
from staygrid.sources.tables import ParquetSources
from staygrid.storage.location import Location
from staygrid.storage.tables import latest_version, write_table
from staygrid.workspace import WORKSPACE_SETTING, Workspace


def _build_config_parser() -> argparse.ArgumentParser:
    """Build a parser with one option per ExtractConfig field. Parsed args omit unset options."""
    parser = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    for field in fields(ExtractConfig):
        options = {"help": f"standard: {field.default}"}
        if field.type is bool:
            options["action"] = argparse.BooleanOptionalAction
        elif field.type is int:
            options["type"] = int
        elif field.name in EXTRACT_CHOICES:
            options |= {"type": str.lower, "choices": EXTRACT_CHOICES[field.name]}
        parser.add_argument("--" + field.name.replace("_", "-"), **options)
    return parser


def _get_config_overrides(args: argparse.Namespace) -> dict:
    return {
        f.name: getattr(args, f.name) for f in fields(ExtractConfig) if f.name in args
    }


def _add_table_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "data_dir", nargs="?", default=None, help="folder of the source tables"
    )
    group.add_argument(
        "--table",
        action="append",
        type=lambda pair: pair.partition("=")[::2],
        metavar="TABLE=NAME",
        help="a source table's name in the catalog, such as chartevents=icu.chart; one for each",
    )


def _resolve_table_locations(args: argparse.Namespace) -> str | dict[str, str]:
    return args.data_dir or dict(args.table)


def _build_parser() -> argparse.ArgumentParser:
    common = _build_config_parser()
    _add_table_arguments(common)
    common.add_argument(
        "--output-dir", default=None, help="where tables and statistics go"
    )
    common.add_argument(
        "--cache-dir", default=None, help="where stages are kept between runs"
    )
    staging = argparse.ArgumentParser(add_help=False, parents=[common])
    staging.add_argument("--force", action="store_true", help="rebuild all stages")

    parser = argparse.ArgumentParser(prog="staygrid", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    extract_cmd = commands.add_parser(
        "extract", parents=[staging], help="write a cohort's three tables"
    )
    extract_cmd.add_argument(
        "--publish-to", help="database in which the three tables get their names"
    )
    rules_cmd = commands.add_parser(
        "rules", help="write the standard rules as JSON files, for editing"
    )
    rules_cmd.add_argument("data_dir", help="folder of the source tables")
    rules_cmd.add_argument("rules_dir", help="folder for the files")
    commands.add_parser("prefetch", parents=[staging], help="save a source's stages")
    commands.add_parser(
        "verify", parents=[common], help="check that written tables are intact"
    )
    package_cmd = commands.add_parser(
        "package", parents=[common], help="fit and pack the baselines"
    )
    package_cmd.add_argument(
        "--packages", required=True, help="folder for the packages"
    )
    package_cmd.add_argument(
        "--task",
        action="append",
        type=TaskSpec.named,
        help="such as shock_12h_gap6h; any number",
    )
    score_cmd = commands.add_parser(
        "score", parents=[common], help="score a cohort with packages"
    )
    score_cmd.add_argument(
        "--packages", required=True, help="folder that `package` wrote"
    )
    commands.add_parser("list", help="show the ready-made queries")
    run_cmd = commands.add_parser(
        "run", parents=[_build_config_parser()], help="run a ready-made query"
    )
    run_cmd.add_argument("query", choices=discover_queries(), metavar="query")
    _add_table_arguments(run_cmd)
    run_cmd.add_argument(
        "--workspace", help="folder for stages, models and reports, kept between runs"
    )
    run_cmd.add_argument("--save", help="new folder to write the result to as Parquet")
    run_cmd.add_argument(
        "--task",
        action="append",
        type=TaskSpec.named,
        help="what a model query predicts, such as shock_12h_gap6h; benchmarks take several",
    )
    run_cmd.add_argument(
        "--tested-split",
        choices=(*SPLITS, "all"),
        help="the stays that a transfer is measured on",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
    elif args.command == "run":
        _run_query(args)
    elif args.command == "rules":
        sources = ParquetSources(build_session(), args.data_dir)
        for name in SOURCES:
            RuleFiles.standard(sources.rules, name).write(
                Location(sources.spark, args.rules_dir)
            )
    else:
        _run_job(args)


def _run_query(args: argparse.Namespace) -> None:
    query = discover_queries()[args.query]
    kwargs = _build_query_kwargs(query, args)
    spark = build_session()
    if args.workspace:
        spark.conf.set(WORKSPACE_SETTING, args.workspace)
    result = query(spark, _resolve_table_locations(args), **kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _build_query_kwargs(query: Callable, args: argparse.Namespace) -> dict:
    """Build the query's keyword arguments. CLI settings override the query's default config."""
    parameters = inspect.signature(query).parameters
    kwargs = {}
    if overrides := _get_config_overrides(args):
        if "config" not in parameters:
            raise SystemExit(f"{args.query} takes no extraction settings")
        kwargs["config"] = replace(parameters["config"].default, **overrides)
    if args.tested_split:
        if "tested_split" not in parameters:
            raise SystemExit(f"{args.query} takes no tested split")
        kwargs["tested_split"] = args.tested_split
    if args.task and "tasks" in parameters:
        kwargs["tasks"] = args.task
    elif args.task:
        if "task" not in parameters or len(args.task) > 1:
            raise SystemExit(f"{args.query} does not take that many tasks")
        kwargs["task"] = args.task[0]
    return kwargs


def _run_job(args: argparse.Namespace) -> None:
    config = ExtractConfig(**_get_config_overrides(args))
    spark = build_session()
    tables = _resolve_table_locations(args)
    workspace = Workspace.open(spark, tables, args.output_dir, args.cache_dir)
    if args.command == "prefetch":
        prefetch(open_source(workspace, config, args.force)).show(truncate=False)
    elif args.command == "verify":
        _verify_tables(workspace, config)
    elif args.command == "package":
        data = TaskData(workspace, args.task or BENCHMARK_TASKS, config)
        print(
            f"packages: {package_baselines(data, Location(spark, args.packages)).path}"
        )
    elif args.command == "score":
        packages = load_packages(Location(spark, args.packages))
        scores_dir = workspace.output / config.source / "scores"
        write_table(score_site(packages, workspace, config), scores_dir)
        print(f"scores: {latest_version(scores_dir).files.path}")
    else:
        extract(workspace, config, args.force, publish_to=args.publish_to)
        for name, version in get_written_versions(workspace, config).items():
            print(f"{name}: {version.files.path}")


def _verify_tables(workspace: Workspace, config: ExtractConfig) -> None:
    tables = check_table_integrity(get_written_versions(workspace, config)).collect()
    for table in tables:
        print(f"{table.table_name}: {table.n_rows} rows, {table.rows_written} written")
    if changed := [table.table_name for table in tables if not table.intact]:
        raise SystemExit(f"Changed since they were written: {', '.join(changed)}")


if __name__ == "__main__":
    main()
