import pyarrow as pa

from estatemill.operators import extract as X
from estatemill.operators.pages import extract_page, slices
from estatemill.plans.ingest import page_outcomes
from estatemill.schema import PAGE_SCHEMA

SEARCH = """<!DOCTYPE html><html><head><script>var t="<div id='MapHomeCard_s'>";</script></head><body>
<div class="HeaderBar"><p>Results<p><b>Sort</div>
<div id="MapHomeCard_out"><a href="/home/0">outside</a></div>
<!-- <div class="HomeCardsContainer flex flex-wrap"><div id="MapHomeCard_c"></div></div> -->
<div class="HomeCardsContainer flex flex-wrap">
 <div id="MapHomeCard_1"><a href="/home/1">x</a><span class="bp-Homecard__Price--value">$512,000</span>
  <span class="stat bp-Homecard__Stats--beds">3 beds</span><span class="bp-Homecard__Stats--baths x">2.5 baths</span>
  <div class="flex bp-Homecard__Address">1 Elm <b>St</b> &amp; Co, Town</div></div>
 <div id="MapHomeCard_2"><a class="nohref">y</a><span class="bp-Homecard__Stats--beds">1 beds</span></div>
</div></body></html>"""

DETAIL = """<html><body>
<div class="bp-PhotoArea bp-PhotoAreaGrid">
 <div id="bp-PhotoArea__photoGridRow-0"><div id="MB-image-card-0"><img src="p1.jpg"><img src="zoom.svg"></div>
  <div id="MB-image-card-1"><span>video</span></div><div id="MB-image-card-2"><img alt="x"></div></div>
 <div id="bp-PhotoArea__photoGridRow-1"><div id="MB-image-card-3"><img src=""></div>
  <div id="MB-image-card-4"><img src="p2.jpg"></div><div id="MB-image-card-5"><img src="p2.jpg"></div></div>
</div>
<div class="keyDetailsList compact"><div class="kv-row"><span class="kv-label">HOA Dues</span><span class="kv-value">$9</span></div></div>
<div class="keyDetailsList"><div class="kv-row"><span class="kv-label"> hoa dues </span><span class="kv-value">$120 monthly</span></div>
 <div class="kv-row"><span class="kv-label">HOA Fee</span><span class="kv-value">$1</span></div></div>
<div class="agent-info-section"><div class="agent-card"><div class="kv-row"><span class="kv-label">Listed by</span><span class="kv-value">First Agent</span></div></div>
 <div class="agent-card"><div class="kv-row"><span class="kv-label">Email</span><span class="kv-value">second@example.com</span></div></div></div>
<div id="askAnAgent-collapsible"><div class="agent-card"><div class="kv-row"><span class="kv-label">Agent</span><span class="kv-value">Host</span></div></div></div>
<div id="publicFactsAndZoning-collapsible"><div class="kv-row"><span class="kv-label">APN</span><span class="kv-value">001-002 03</span></div></div>
</body></html>"""


def test_cards_inside_results_only():
    page = extract_page(SEARCH)
    cards = page["cards"]
    assert [c["card_id"] for c in cards] == ["MapHomeCard_1", "MapHomeCard_2"]
    first = cards[0]
    assert first["address"] == "1 Elm St & Co, Town"
    assert (first["price"], first["beds"], first["baths"], first["href"]) == ("$512,000", "3 beds", "2.5 baths", "/home/1")
    assert cards[1]["price"] is None and cards[1]["href"] is None and cards[1]["card_pos"] == 2


def test_pages_of_a_batch_are_handed_on_in_slices():
    read = []

    def batches():
        for numbers in ([0, 1, 2, 3, 4], [], [5]):
            read.append(numbers)
            yield pa.record_batch({"n": pa.array(numbers, pa.int64())})

    found = slices(batches(), 2)
    assert next(found).column("n").to_pylist() == [0, 1] and len(read) == 1
    assert [part.column("n").to_pylist() for part in found] == [[2, 3], [4], [5]]


def test_gallery_and_sections():
    page = extract_page(DETAIL)
    assert page["raw_photos"] == ["p1.jpg", None, "", "p2.jpg", "p2.jpg"]
    assert page["key_details_pairs"][0] == {"label": " hoa dues ", "value": "$120 monthly"}
    assert page["listing_agent_pairs"] == [{"label": "Listed by", "value": "First Agent"}]
    assert all(page[f"has_{s}"] for s in ["key_details", "listing_agent", "site_agent", "public_facts"])
    assert extract_page("<html><body>nothing</body></html>")["raw_photos"] is None


def test_rule_fields_and_rejects(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/field_labels.parquet")
    rows = [
        (1, "search", "https://h.example/s", None, SEARCH),
        (1, "detail", "https://h.example/home/1", None, DETAIL),
        (1, "detail", "https://h.example/home/1", None, None),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).withColumn(
        "fetched_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp()
    )
    runs = spark.createDataFrame([(1, "Town", "https://h.example")], "crawl_id bigint, location string, base_url string")
    out = {r["card_pos"]: r for r in page_outcomes(pages, runs, labels).collect()}
    assert out[1]["reject_reason"] is None
    assert out[1]["hoa_fee"] == "$120 monthly"
    assert out[1]["listing_agent_name"] == "First Agent" and out[1]["listing_agent_contact"] == ""
    assert out[1]["photos"] == ["p1.jpg", "p2.jpg", "p2.jpg"]
    assert out[1]["finished_sqft"] == "" and out[1]["APN"] == "001-002 03"
    assert out[2]["reject_reason"] == "broken_card"


def test_card_counts_match_markup(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/crawl_pages.parquet")
    cards = X.explode_cards(pages)
    assert cards.filter("card_pos < 1").count() == 0
    assert cards.count() == cards.dropDuplicates(["crawl_id", "page_url", "fetched_at", "card_pos"]).count()
