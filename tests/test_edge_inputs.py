"""Inputs that are valid but unusual: a session in another time zone, equal scores, omitted end tags."""

from __future__ import annotations

import datetime as dt
from formline.sources.html import parse_tables
from formline.sources.landing import stamp_provenance


def test_stamp_keeps_the_time_in_any_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = dt.datetime(2025, 6, 1, 8, 0)
        assert stamp_provenance(spark.range(1), 2025, at).first().batch_at == at
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_table_head_without_end_tag():
    closed = "<table><thead><tr><th>A</th></tr></thead><tbody><tr><td>1</td></tr></tbody></table>"
    assert parse_tables(closed.replace("</thead>", "") * 2) == parse_tables(closed * 2)
