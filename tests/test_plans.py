"""Physical plans: pushdown, pruning, bounded windows, no Python stages."""

import contextlib
import io

from pricetrail.operators import history as H
from pricetrail.plans import catalogue, pages
from pricetrail.sources import read_known_listings, read_known_prices, read_sightings


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_filters_and_columns_reach_the_scan(spark, sf01):
    plan = plan_of(catalogue.average_prices_filtered(spark, sf01))
    assert "EqualTo(make,Valdra)" in plan
    assert "ReadSchema: struct<id:bigint,make:string,model:string,year:int>" in plan


def test_previous_prices_trim_before_shuffle(spark, sf01):
    plan = plan_of(catalogue.previous_prices(spark, sf01))
    assert plan.count("WindowGroupLimit") >= 2
    assert "SortAggregate" not in plan


def test_latest_prices_hash_aggregate(spark, sf01):
    plan = plan_of(catalogue.latest_prices(spark, sf01))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_classification_stays_in_the_jvm(spark, sf01):
    classified = H.classify(read_sightings(spark, sf01), read_known_listings(spark, sf01),
                            read_known_prices(spark, sf01))
    plan = plan_of(classified)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" in plan


def test_python_only_in_extraction(spark, sf01):
    plan = plan_of(pages.extract_cards(spark, sf01))
    assert "MapInPandas" in plan
    assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython"))
