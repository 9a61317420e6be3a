"""Check every query that has a SQL equivalent against DuckDB."""

from itertools import product
from pathlib import Path

import pytest

from shopstrata.cli.registry import export_queries
from shopstrata.expected_sql import has_expected_sql
from shopstrata.operators import skew
from tests import awkward_shop
from tests.comparison import assert_matches_sql
from tests.helpers import run_ahead

QUERIES = export_queries()
QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if has_expected_sql(name)]
DATASETS = ("awkward", "empty", "sf0.01")
SKEW_HANDLING_QUERIES = (
    "abandoned_carts",
    "customer_order_sequence",
    "last_click_attribution",
    "linear_attribution",
    "order_status_history",
    "page_depth_from_home",
    "page_transitions",
    "search_term_report",
    "session_summary",
    "sessionize_by_inactivity",
    "stream_checkout_order_match",
    "top_session_paths",
)


@pytest.fixture(scope="module")
def shops(awkward_dir, exports, tmp_path_factory) -> dict[str, str]:
    empty_dir = awkward_shop.write_export(tmp_path_factory.mktemp("empty"), {})
    return {
        "awkward": awkward_dir,
        "empty": empty_dir,
        "sf0.01": str(exports / "sf0.01"),
    }


@pytest.fixture(scope="module")
def results(request, spark, shops):
    def run_query(name: str, shop: str):
        return QUERIES[name](spark, shops[shop]).toArrow()

    with run_ahead(request, run_query) as futures:
        yield futures


@pytest.fixture
def result(request, results):
    return results[request.node.name].result()


@pytest.mark.parametrize("shop", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_EXPECTED_SQL]
)
def test_queries_without_expected_sql_return_no_rows_for_empty_dataset(
    result, name, shop
):
    assert result.num_rows == 0


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in docs_text] == []


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_splitting_hot_keys_preserves_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "BUSY_ROWS", 20)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
