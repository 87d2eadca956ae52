"""Evaluation queries for every task and model in the saved_predictions table in `data_dir`."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygrid.config import BASELINES
from staygrid.evaluation import bootstrap, calibration, thresholds
from staygrid.functions.categories import age_band
from staygrid.session import checkpoint, run_concurrently
from staygrid.sources.named_tables import open_sources
from staygrid.storage.tables import write_report
from staygrid.workspace import Workspace
