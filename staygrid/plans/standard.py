"""Default runs that other jobs depend on. Each reuses results already saved in the workspace."""

from functools import partial

from staygrid.config import ExtractConfig
from staygrid.layout import SOURCES
from staygrid.plans.extract import Extract, extract, stage_source
from staygrid.plans.stages import open_source
from staygrid.plans.statistics import resolve_statistics
from staygrid.session import run_concurrently
from staygrid.sources.adapter import Adapter
from staygrid.workspace import Workspace


def open_default_source(
    workspace: Workspace, source_name: str, *stages: str
) -> Adapter:
    """Open a source with default settings and cache its cohort and the given stages."""
    source = open_source(workspace, ExtractConfig(source=source_name))
    source.save("stays")
    source.save(*stages)
    return source


def get_default_extracts(workspace: Workspace, exit_point: str) -> dict[str, Extract]:
    """Return both sources' output tables under default settings, extracting them if needed."""
    configs = [ExtractConfig(source=name, exit_point=exit_point) for name in SOURCES]
    if configs[0].reaches("impute"):
        # The network needs the centre's statistics, so stage both before extracting either.
        centre, _ = run_concurrently(
            workspace.spark, partial(stage_source, workspace), configs
        )
        resolve_statistics(workspace, centre)
    extracts = run_concurrently(
        workspace.spark, partial(extract, workspace, keep_output=True), configs
    )
    return dict(zip(SOURCES, extracts))
