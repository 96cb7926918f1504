"""Split landed result pages into listing cards with a site's selectors.

This is the one stage that needs Python: ordinary listing HTML (void tags,
unclosed elements, truncated pages) is not well-formed XML, so it is read
with the standard library's ``html.parser`` in ``mapInPandas`` tasks. Pages
arrive joined to their profile row, so one pass handles every site. Each
page yields one row per card element in document order:

* a selector is ``tag.class`` and matches an element with that tag whose
  class attribute holds that whole token;
* every matching element is a card, also one inside another card, which is
  how a card without a closing tag holds the next one;
* ``title`` and ``price_text`` are the full descendant text (entities
  decoded) of the first matching element, ``details`` the texts of all
  matching elements, ``href`` the first link's attribute; one element may
  serve several of them;
* a closing tag closes every element opened after its match; elements still
  open at the end of the document end there, and a tag cut off by the end
  is ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd

CARD_COLUMNS = ["page_id", "card_pos", "website", "fetched_at", "listing_id",
                "title", "has_link", "href", "price_text", "details"]

# Elements that never have content or a closing tag.
VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img",
                       "input", "link", "meta", "param", "source", "track",
                       "wbr", "keygen", "command"})


def parse_selector(selector: str) -> tuple[str, str]:
    """Split ``tag.class`` into its lower-case tag and its class token."""
    tag, _, cls = selector.strip().partition(".")
    return tag.lower(), cls


class Element:
    """One element with its attributes, texts and child elements."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []

    def matches(self, selector: tuple[str, str]) -> bool:
        return self.tag == selector[0] and selector[1] in self.attributes.get("class", "").split()

    def inside(self) -> Iterator[Element | str]:
        """All descendants and texts in document order."""
        waiting = self.children[::-1]
        while waiting:
            found = waiting.pop()
            yield found
            if isinstance(found, Element):
                waiting.extend(reversed(found.children))

    def text(self) -> str:
        return "".join(found for found in self.inside() if isinstance(found, str))


class TreeBuilder(HTMLParser):
    """Builds the element tree of one page under ``root``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("", {})
        self._open = [self.root]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {k: v or "" for k, v in attrs})
        self._open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self._open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._open.pop()

    def handle_endtag(self, tag):
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                return

    def handle_data(self, data):
        self._open[-1].children.append(data)


def read_card(card: Element, profile: dict) -> dict:
    """The parts of one card element."""
    parts = [e for e in card.inside() if isinstance(e, Element)]
    matching = {part: [e for e in parts if e.matches(parse_selector(profile[f"{part}_selector"]))]
                for part in ("title", "link", "price", "details")}
    first = lambda part: matching[part][0].text() if matching[part] else None
    return {"listing_id": card.attributes.get(profile["id_attribute"].lower()),
            "title": first("title"), "has_link": bool(matching["link"]),
            "href": matching["link"][0].attributes.get("href") if matching["link"] else None,
            "price_text": first("price"), "details": [e.text() for e in matching["details"]]}


def cut_partial_tag(html: str) -> str:
    """Drop a tag that the end of the document cuts off."""
    last = html.rfind("<")
    if last >= 0 and html.find(">", last) < 0 and re.match(r"<(?:[A-Za-z/!?]|$)", html[last:]):
        return html[:last]
    return html


def page_cards(html: str | None, profile: dict) -> list[dict]:
    """The cards of one page, in document order."""
    if not html:
        return []
    parser = TreeBuilder()
    parser.feed(cut_partial_tag(html))
    parser.close()
    selector = parse_selector(profile["card_selector"])
    return [read_card(e, profile) for e in parser.root.inside()
            if isinstance(e, Element) and e.matches(selector)]


PROFILE_FIELDS = ["card_selector", "id_attribute", "title_selector",
                  "link_selector", "price_selector", "details_selector"]


CARDS_AT_ONCE = 2_000


def extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: pages with profile columns in, cards out.

    Cards are handed over about ``CARDS_AT_ONCE`` at a time, so that a worker
    never holds those of a whole batch of pages.
    """
    cards = []
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            profile = {f: getattr(row, f) for f in PROFILE_FIELDS}
            cards += [{"page_id": row.page_id, "card_pos": pos, "website": row.website,
                       "fetched_at": row.fetched_at, **card}
                      for pos, card in enumerate(page_cards(row.html, profile))]
            if len(cards) >= CARDS_AT_ONCE:
                yield pd.DataFrame(cards, columns=CARD_COLUMNS)
                cards = []
    if cards:
        yield pd.DataFrame(cards, columns=CARD_COLUMNS)
