import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staygrid.operators import skew
from tests.llm.support import DOCUMENTS_SCHEMA, EMBEDDINGS_SCHEMA, PAGES_SCHEMA
from tests.support import arrow_table, sample_dir

# Synthetic edge-case values appended to the sample tables.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1 2 3",
    "One",
    "one",
    "İ x\r\ny\x0bz\xa0w",
    "long " * 30_000,
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "HTTP://A.Example.ORG/es/?x",
    "x://org",
    "x://borg/",
]
EDGE_CASE_VECTORS = [
    None,
    [0.0] * 64,
    [None] * 64,
    [float("nan")] * 64,
    [float("inf")] * 64,
    [0.5] * 64,
]


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(text, None, None, None) for text in EDGE_CASE_TEXTS],
        ),
        "pages": (PAGES_SCHEMA, list(zip(EDGE_CASE_URLS, EDGE_CASE_TEXTS))),
        "embeddings": (EMBEDDINGS_SCHEMA, [(vector,) for vector in EDGE_CASE_VECTORS]),
        "benchmark": ("item_id long, text string", list(zip(EDGE_CASE_TEXTS[:-1]))),
    }
    for name, (schema, rows) in edge_cases.items():
        edge_case_table = arrow_table(
            schema, [(5000 + 25 * n, *row) for n, row in enumerate(rows * 2)]
        )
        sample_table = pq.read_table(
            f"{sample_dir('sf0.01')}/{name}.parquet",
            columns=edge_case_table.column_names,
        )
        combined_table = pa.concat_tables(
            [sample_table.cast(edge_case_table.schema), edge_case_table]
        )
        pq.write_table(combined_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def hot_keys(monkeypatch):
    """Lower the hot-key threshold to a few dozen rows so that small inputs trigger salting."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 25)
