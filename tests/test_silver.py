"""Silver normalisation: field fallbacks, strict conversions and odd records."""

from __future__ import annotations

import datetime as dt

from haulkpi.operators import silver
from tests.conftest import bronze_frame


# All records in this module are made up for the test.


def one(spark, entity, record):
    return silver.normalise(bronze_frame(spark, entity, [record]), entity).collect()[0]


def test_fallback_is_chosen_on_raw_value_before_conversion(spark):
    row = one(spark, "tickets", {"id": None, "ticketId": "T9", "order": {"id": 7}})
    assert row.ticket_id == "T9"
    assert row.order_id == "7"
    assert row.status == "UNKNOWN"
    # An unparsable primary is chosen and gives NULL although the fallback would convert.
    assert one(spark, "tickets", {"netWeight": "n/a", "actualNetWeight": 21}).net_weight is None


def test_empty_string_is_a_value_and_scalar_paths_give_null(spark):
    assert one(spark, "tickets", {"id": "", "ticketId": "T9"}).ticket_id == ""
    row = one(spark, "tickets", {"id": "T9", "order": "x"})
    assert (row.ticket_id, row.order_id) == ("T9", None)


def test_text_keeps_case_and_spaces_and_nulls_containers(spark):
    row = one(spark, "tickets", {"status": " closed ", "productName": {"x": 1}, "laneId": [1]})
    assert row.status == " closed "
    assert row.product_name is None and row.lane_id is None


def test_timestamps_strict_iso_offset_dropped(spark):
    cases = {
        "2026-02-30T00:00:00Z": None,
        "2026-01-05T10:00:00-05:00": dt.datetime(2026, 1, 5, 10, 0),
        "2026-01-05 10:00:00": dt.datetime(2026, 1, 5, 10, 0),
        "2026-01-05T10:00:00.123456Z": dt.datetime(2026, 1, 5, 10, 0, 0, 123456),
        "01/05/2026 10:00": None,
        "": None,
        "2026-01-05": None,
    }
    for text, expected in cases.items():
        assert one(spark, "tickets", {"loadedAt": text}).loaded_ts == expected, text


def test_doubles_accept_numbers_and_plain_decimal_text(spark):
    cases = {21: 21.0, 19.4: 19.4, "21.5": 21.5, "1,250.00": None, "NaN": None, "pending": None, "-3": -3.0}
    for value, expected in cases.items():
        assert one(spark, "tickets", {"netWeight": value}).net_weight == expected, value


def test_dates_only_iso(spark):
    assert one(spark, "invoices", {"dueDate": "2026-03-01"}).due_date == dt.date(2026, 3, 1)
    for text in ("01/03/2026", "2026-03-32", "2026-03-01T00:00:00Z"):
        assert one(spark, "invoices", {"dueDate": text}).due_date is None, text


def test_non_object_records_give_a_row_of_nulls_with_defaults(spark):
    rows = silver.normalise(bronze_frame(spark, "customers", ["not json", "[1,2]", "{}"]), "customers").collect()
    assert len(rows) == 3
    for r in rows:
        assert r.customer_id is None
        assert (r.customer_segment, r.region) == ("Unclassified", "Unknown")


def test_nested_position_fallback(spark):
    row = one(spark, "dispatch_events", {"eventId": "E1", "position": {"latitude": 0.0, "longitude": -100.5}})
    assert (row.dispatch_event_id, row.latitude, row.longitude) == ("E1", 0.0, -100.5)
    assert one(spark, "dispatch_events", {"position": "unavailable"}).latitude is None


def test_normalisation_quality_counts(spark):
    bronze = bronze_frame(spark, "orders", [{"id": "O1", "status": "OPEN", "scheduledDate": "bad"},
                                            {"orderId": "O2", "dispatchDate": "2026-01-02"},
                                            {"id": None}])
    q = {r.column_name: r for r in silver.normalisation_quality(bronze).where("entity = 'orders'").collect()}
    assert q["order_id"].records == 3
    assert q["order_id"].from_fallback == 1 and q["order_id"].nulls == 1
    assert q["scheduled_date"].failed_conversion == 1 and q["scheduled_date"].from_fallback == 1
    assert q["status"].from_fallback == 0 and q["status"].nulls == 0


def test_numbers_in_text_fields_are_plain_decimals(spark):
    record = '{"id":12345678.9,"orderId":0.00012,"order":{"id":1},"customerId":"1.5E7","yardId":123456789.5,"laneId":1234567890123,"productId":7.25}'
    row = one(spark, "tickets", record)
    assert (row.ticket_id, row.order_id, row.customer_id, row.location_id, row.lane_id, row.product_id) \
        == ("12345678.9", "0.00012", "1.5E7", "123456789.5", "1234567890123", "7.25")


def test_one_text_that_needs_a_typed_look_leaves_the_others_as_they_are(spark):
    records = [{"id": "A|{", "orderId": {"id": "x"}, "customerId": 1.5e10, "laneId": "{L}", "productId": "1.5E10", "status": "[open]"},
               {"id": "B|1.5E10", "order": {"id": [1]}, "customer": {"id": "c|[d]"}, "laneId": "a\n{b", "status": {}}]
    first, second = silver.normalise(bronze_frame(spark, "tickets", records), "tickets").orderBy("ticket_id").collect()
    assert (first.ticket_id, first.order_id, first.customer_id) == ("A|{", None, "15000000000")
    assert (first.lane_id, first.product_id, first.status) == ("{L}", "1.5E10", "[open]")
    assert (second.ticket_id, second.order_id, second.customer_id) == ("B|1.5E10", None, "c|[d]")
    assert (second.lane_id, second.status) == ("a\n{b", None)


def test_the_typed_row_is_made_without_reading_the_record_again(spark, capsys):
    silver.normalise(bronze_frame(spark, "tickets", [{"id": "A"}]), "tickets").explain()
    (made,) = [line for line in capsys.readouterr().out.splitlines() if "Generate inline" in line]
    assert "ticket_id" in made and "variant_get" not in made
