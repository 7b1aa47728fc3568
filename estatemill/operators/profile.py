"""Site profile: where the listing site puts each piece of a page.

Selectors are data, so the same extraction pass runs on another site's markup by passing
another profile.  A matcher names a tag and tests one attribute in one of four ways:
``equals`` (the whole attribute, case-sensitive), ``prefix`` (the attribute starts with the
value), ``token`` (one class token equals the value) or ``token_prefix`` (one class token starts
with the value); ``any`` matches every element with the tag.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from estatemill.operators.html_tree import Element


@dataclass(frozen=True)
class Matcher:
    tag: str | None
    attribute: str
    mode: str
    value: str

    def __call__(self, node: Element) -> bool:
        if self.tag is not None and node.tag != self.tag:
            return False
        if self.mode == "any":
            return True
        if self.mode in ("token", "token_prefix"):
            tokens = node.classes() if self.attribute == "class" else (node.get(self.attribute) or "").split()
            if self.mode == "token":
                return self.value in tokens
            return any(t.startswith(self.value) for t in tokens)
        actual = node.get(self.attribute)
        if actual is None:
            return False
        if self.mode == "equals":
            return actual == self.value
        if self.mode == "prefix":
            return actual.startswith(self.value)
        raise ValueError(f"unknown match mode {self.mode!r}")


@dataclass(frozen=True)
class SiteProfile:
    results: Matcher
    card: Matcher
    address: Matcher
    price: Matcher
    beds: Matcher
    baths: Matcher
    link: Matcher
    link_attribute: str
    gallery: Matcher
    gallery_row: Matcher
    image_card: Matcher
    image: Matcher
    image_attribute: str
    sections: dict[str, Matcher]
    agent_card: Matcher
    pair: Matcher
    pair_label: Matcher
    pair_value: Matcher
    # Sections whose fields describe one agent: only the first agent card counts.
    agent_sections: tuple[str, ...] = field(default=("listing_agent", "site_agent"))


# The listing site's markup, as captured: containers, card parts, gallery and the four detail
# sections (fees, listing agents, the site's own agents, public facts), plus the labelled-pair
# layout inside a section.
DEFAULT_PROFILE = SiteProfile(
    results=Matcher("div", "class", "equals", "HomeCardsContainer flex flex-wrap"),
    card=Matcher("div", "id", "prefix", "MapHomeCard_"),
    address=Matcher("div", "class", "token_prefix", "bp-Homecard__Address"),
    price=Matcher("span", "class", "token_prefix", "bp-Homecard__Price"),
    beds=Matcher("span", "class", "token_prefix", "bp-Homecard__Stats--beds"),
    baths=Matcher("span", "class", "token_prefix", "bp-Homecard__Stats--baths"),
    link=Matcher("a", "class", "any", ""),
    link_attribute="href",
    gallery=Matcher("div", "class", "equals", "bp-PhotoArea bp-PhotoAreaGrid"),
    gallery_row=Matcher("div", "id", "prefix", "bp-PhotoArea__photoGridRow-"),
    image_card=Matcher("div", "id", "prefix", "MB-image-card-"),
    image=Matcher("img", "class", "any", ""),
    image_attribute="src",
    sections={
        "key_details": Matcher("div", "class", "equals", "keyDetailsList"),
        "listing_agent": Matcher("div", "class", "equals", "agent-info-section"),
        "site_agent": Matcher("div", "id", "equals", "askAnAgent-collapsible"),
        "public_facts": Matcher("div", "id", "equals", "publicFactsAndZoning-collapsible"),
    },
    agent_card=Matcher(None, "class", "token", "agent-card"),
    pair=Matcher(None, "class", "token", "kv-row"),
    pair_label=Matcher(None, "class", "token", "kv-label"),
    pair_value=Matcher(None, "class", "token", "kv-value"),
)
