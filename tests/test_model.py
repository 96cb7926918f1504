"""Fair-price model: held-out accuracy, coverage and repeatability."""

from pyspark.sql import functions as F

from pricetrail.plans import catalogue


def test_held_out_error_and_rerun(spark, sf01):
    pred = catalogue.fair_price_model(spark, sf01)
    current = catalogue.current_listings(spark, sf01).where(F.col("price") > 0)
    assert pred.count() == current.count()
    assert pred.where(F.col("predicted_price") <= 0).count() == 0
    held = current.join(pred, "id").where(F.col("id") % 5 == 0)
    err = held.select((F.abs(F.col("predicted_price") - F.col("price")) / F.col("price")).alias("e"))
    assert err.agg(F.percentile("e", 0.5)).first()[0] <= 0.25
    again = catalogue.fair_price_model(spark, sf01)
    a = {r.id: r.predicted_price for r in pred.collect()}
    b = {r.id: r.predicted_price for r in again.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * abs(a[k]) for k in a)


def test_learned_deals_are_below_prediction(spark, sf01):
    deals = catalogue.learned_deals(spark, sf01)
    assert deals.where(F.col("price") > 0.8 * F.col("predicted_price") + 1e-6).count() == 0
