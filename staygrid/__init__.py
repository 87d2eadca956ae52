"""Intensive-care records on Spark: cohorts, time-binned features, prediction tasks and profiles."""

from staygrid.config import ExtractConfig, TaskSpec
from staygrid.session import build_session
from staygrid.workspace import Workspace

__all__ = ["ExtractConfig", "TaskSpec", "Workspace", "build_session"]
