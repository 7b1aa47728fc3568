import pytest

from estatemill.functions.json_text import numbers_as_written, single_json
from estatemill.operators.html_tree import parse_html
from estatemill.operators.messages import classify_messages
from estatemill.sources.tables import ensure_stored_property_table, read_table


# Payloads made up for the test.
@pytest.mark.parametrize(
    "payload, apn",
    [
        ('{"APN":1e3,"county":"c"}', "1e3"),
        ('{"APN":4.50,"county":"c"}', "4.50"),
        ('{"APN":-500000.0,"county":"c 12 \\"3\\" 4"}', "-500000.0"),
        ('{"APN":1234567890123456789012345678901234567890123,"county":"c"}', "1234567890123456789012345678901234567890123"),
        (' {"APN":"1","county":"c"} ', "1"),
        ('{"APN":"1","county":"c"} {"APN":"2"}', None),
        ('{"APN":"1","county":"c"} junk }', None),
        ('{"APN":"1","county":"c"},{"APN":"2"}', None),
    ],
)
def test_messages_are_one_object_with_numbers_as_written(spark, payload, apn):
    row = (None, payload.encode(), "t", 0, 1, None)
    envelope = spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    found = classify_messages(envelope).first()
    assert found["APN"] == apn
    assert found["reject_reason"] == (None if apn else "malformed_json")


def test_open_table_cells_end_where_the_next_begins():
    tree = parse_html("<table><tr><td>APN<td>12<tr><td>Style<td>Ranch</table>after")
    assert [c.text() for c in tree.find_all(lambda e: e.tag == "td")] == ["APN", "12", "Style", "Ranch"]


def test_stored_tables_of_two_folders_stay_apart(spark, sf001, sf01):
    for folder in (sf001, sf01, sf001):
        found = ensure_stored_property_table(spark, folder)
        assert found.count() == read_table(spark, folder, "properties_current").count()
