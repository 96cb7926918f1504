"""Card extraction: fixture pages, and cards rendered to HTML and read back."""

import html as htmllib

import pandas as pd
from pyspark.sql import functions as F

from pricetrail.operators.extract import CARD_COLUMNS, extract_batches, page_cards
from pricetrail.operators import pages as PG
from pricetrail.sources import read_cards, read_pages, read_profiles

POSITIONAL = {"card_selector": "div.listing-card", "id_attribute": "id",
              "title_selector": "h2.listing-card__title", "link_selector": "a.listing-card__link",
              "price_selector": "span.listing-card__price",
              "details_selector": "span.listing-card__characteristics"}

# A made-up result page for the test, ending in a cut-off tag.
PAGE = """<div class="listing-card featured" id="p1">
  <a class="listing-card__link" href="/v/1"><img src="1.jpg"></a>
  <h2 class="listing-card__title"> Toyota <b>Hilux</b> 4x4&nbsp;</h2>
  <span class="listing-card__price">$25,900</span>
  <span class="listing-card__characteristics">2018</span>
  <span class="listing-card__characteristics">85.000 km</span>
  <span class="listing-card__characteristics">Quito</span>
</div>
<div class="listing-card" id="p2"><a class="listing-card__link" href="/v/2"></a></div>
<div class="listing-card" id="p3"><a class="listing-card__link"></a></div>
<div class="listing-card" id="p4"><h2 class="listing-card__title">Kia Rio</h2></div>
<div class="listing-card-ad">not a card</div>
<div class="listing-card" id="p5"><span class="listing-card__price">12<br>00</span><h2 class="listing-card__title">Cut o"""


def test_fixture_page():
    cards = page_cards(PAGE, POSITIONAL)
    assert [c["listing_id"] for c in cards] == ["p1", "p2", "p3", "p4", "p5"]
    assert cards[0]["title"] == " Toyota Hilux 4x4\xa0"
    assert cards[0]["details"] == ["2018", "85.000 km", "Quito"]
    assert (cards[1]["has_link"], cards[1]["href"], cards[1]["title"]) == (True, "/v/2", None)
    assert (cards[2]["has_link"], cards[2]["href"]) == (True, None)
    assert cards[3]["has_link"] is False
    assert (cards[4]["price_text"], cards[4]["title"]) == ("1200", "Cut o")


def test_cards_of_many_pages_leave_in_small_groups():
    pages = pd.DataFrame([{"page_id": i, "website": "w", "fetched_at": None, "html": PAGE, **POSITIONAL}
                          for i in range(1_000)])
    groups = list(extract_batches(iter([pages])))
    assert max(map(len, groups)) < 2_100
    cards = pd.concat(groups)
    assert list(cards.columns) == CARD_COLUMNS
    assert list(zip(cards["page_id"], cards["card_pos"])) == [(i, k) for i in range(1_000) for k in range(5)]


SHORT = {"card_selector": "div.c", "id_attribute": "id", "title_selector": "h2.t", "link_selector": "a.l",
         "price_selector": "span.p", "details_selector": "span.d"}


def test_parts_inside_parts():
    card, = page_cards('<div class="c"><h2 class="t"><span class="d">2018</span> Kia</h2>'
                       '<span class="p d">900 < 100</span></div>', SHORT)
    assert (card["title"], card["price_text"]) == ("2018 Kia", "900 < 100")
    assert card["details"] == ["2018", "900 < 100"]


def test_unclosed_and_nested_cards_are_all_found():
    cards = page_cards('<div class="c" id="a"><h2 class="t">A</h2><div class="c" id="b"><h2 class="t">B</h2>'
                       '</div><div class="c" id="e"><h2 class="t">price < 100', SHORT)
    assert [(c["listing_id"], c["title"]) for c in cards] == [("a", "A"), ("b", "B"), ("e", "price < 100")]


def _render(card, prof) -> str:
    def el(sel, text, extra=""):
        tag, cls = sel.split(".")
        return f'<{tag} class="{cls}"{extra}>{htmllib.escape(text)}</{tag}>'
    tag, cls = prof["card_selector"].split(".")
    ident = "" if card.listing_id is None else f' {prof["id_attribute"]}="{htmllib.escape(card.listing_id)}"'
    parts = []
    if card.has_link:
        ltag, lcls = prof["link_selector"].split(".")
        href = "" if card.href is None else f' href="{htmllib.escape(card.href)}"'
        parts.append(f'<{ltag} class="{lcls}"{href}></{ltag}>')
    if card.title is not None:
        parts.append(el(prof["title_selector"], card.title))
    if card.price_text is not None:
        parts.append(el(prof["price_selector"], card.price_text))
    parts += [el(prof["details_selector"], d) for d in card.details]
    return f'<{tag} class="{cls}"{ident}>{"".join(parts)}</{tag}>'


def test_rendered_cards_round_trip(spark, sf001):
    profiles = {r.website: r.asDict() for r in read_profiles(spark, sf001).collect()}
    cards = read_cards(spark, sf001).dropDuplicates(["page_id", "card_pos"]).collect()
    by_page = {}
    for c in sorted(cards, key=lambda c: (c.page_id, c.card_pos)):
        by_page.setdefault((c.page_id, c.website), []).append(c)
    checked = 0
    for (page_id, site), page in by_page.items():
        html = "<html><body>" + "".join(_render(c, profiles[site]) for c in page) + "</body></html>"
        got = page_cards(html, profiles[site])
        assert len(got) == len(page)
        for want, card in zip(page, got):
            for k in ("listing_id", "title", "has_link", "href", "price_text"):
                assert card[k] == getattr(want, k), (k, card[k], getattr(want, k))
            assert card["details"] == list(want.details)
            checked += 1
    assert checked == len(cards)


def test_unrelated_pages_give_no_cards(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select(
        "page_id", F.lit("ruedas").alias("website"), F.lit(1).alias("page_no"),
        F.current_timestamp().alias("fetched_at"), F.lit(200).alias("status"), "html")
    assert PG.extract_cards(pages, read_profiles(spark, sf001)).count() == 0


def test_accepted_plus_rejected_equal_cards(spark, sf01):
    pages, prof = read_pages(spark, sf01), read_profiles(spark, sf01)
    kept = PG.scan_pages(pages, prof)
    cards = PG.extract_cards(kept, prof)
    norm = PG.site_observations(pages, prof)
    assert norm.count() == cards.count()
    assert norm.select("seq").distinct().count() == norm.count()


def test_pages_reach_python_a_few_hundred_at_a_time(spark):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.unset(size)
    pages = spark.createDataFrame([(1, "w", None, PAGE)], "page_id long, website string, fetched_at timestamp, html string")
    profiles = spark.createDataFrame([{"website": "w", **POSITIONAL}])
    assert PG.extract_cards(pages, profiles).count() == 5
    assert int(spark.conf.get(size)) <= 500
