"""Late sightings spliced into a tracked store, against SQL over all sightings."""

import pytest

from pricetrail.plans import adverts
from pricetrail.plans.sightings import tracked_store
from pricetrail.session import fresh_dir
from pricetrail.sources import read_sightings
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_repaired_store_equals_one_without_late_rows(spark, request, scale):
    root = request.getfixturevalue(scale)
    tracked, sightings = tracked_store(spark, root), read_sightings(spark, root)
    repaired = adverts.repaired_store(spark, tracked, sightings, fresh_dir(spark, "repaired"))
    assert assert_same_rows(adverts.read_corrections(spark, repaired), adverts.REPAIR_LATE_SIGHTINGS_SQL, root) > 0
    assert_same_rows(repaired.prices(), adverts.REPAIRED_PRICE_LOG_SQL, root)
    assert_same_rows(repaired.listings().select("id", "url", "first_seen"), adverts.REPAIRED_LISTINGS_SQL, root)
