"""Names learnt from titles, against SQL that extends them word by word."""

import pytest

from pricetrail.operators.model_names import canonical_models
from pricetrail.plans import catalogue
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert assert_same_rows(catalogue.canonical_models(spark, root), catalogue.CANONICAL_MODELS_SQL, root) > 0


def test_names_grow_while_enough_titles_agree(spark):
    """70 titles start with kia, 7 with kia rio: just a tenth. Of those, 4 go on alike."""
    long = " ".join(["slogan"] * 3000)
    titles = (["KIA"] * 63 + ["Kia　rio  GLX"] * 4 + ["kia Rio", " kia rio\t", "Kia Rio x"]
              + ["fiat uno"] * 4 + [long] * 5 + [None, "", "   "])
    rows = spark.createDataFrame(list(enumerate(titles)), "id long, title string")
    got = {r.id: (r.name, r.listings) for r in canonical_models(rows).collect()}
    want = [("kia", 63)] * 63 + [("kia rio", 7)] * 7 + [("fiat", 4)] * 4 + [(long, 5)] * 5 + [("", 3)] * 3
    assert got == dict(enumerate(want))
    assert canonical_models(rows.limit(0)).count() == 0
