"""HTML table extraction and header flattening on made-up pages."""

from __future__ import annotations

from formline.plans.pages import flatten_headers, select_stats_table
from formline.sources.html import html_tables, parse_tables

# Made-up pages for the test.
LEADERS = "<table><tr><th>Leader</th><th>PTS</th></tr><tr><td>A</td><td>30</td></tr></table>"
TWO_ROW = (
    "<table><thead><tr><th colspan='2'></th><th colspan='2'>Shooting</th></tr>"
    "<tr><th>RK</th><th>PLAYER</th><th>FG%</th><th>3PM</th></tr></thead>"
    "<tbody><tr><td>1</td><td>Ann &amp; Co</td><td>45.5</td><td>2</td></tr>"
    "<tr><td>2</td><td>B&eacute;a<td>40<td></tr></tbody></table>"
)
PLAIN = (
    "<table><tr><th>RK</th><th>PLAYER</th><th>GP</th></tr>"
    "<tr><td>1</td><td> Cy </td><td>10</td></tr><tr><td>2</td><td>Di</td><td>9</td></tr></table>"
)


def test_parse_tables_headers_spans_entities_unclosed_cells():
    tables = parse_tables("<html><body>" + LEADERS + TWO_ROW + "</body></html>")
    assert len(tables) == 2
    header, spans, body = tables[1]
    assert header == [["", "Shooting"], ["RK", "PLAYER", "FG%", "3PM"]]
    assert spans == [[2, 2], [1, 1, 1, 1]]
    assert body == [["1", "Ann & Co", "45.5", "2"], ["2", "Béa", "40", ""]]


def test_no_tables_and_null_page():
    assert parse_tables("<p>nothing</p>") == []
    assert parse_tables(None) == []


def test_select_and_flatten(spark):
    pages = spark.createDataFrame(
        [(1, LEADERS + PLAIN), (2, LEADERS + TWO_ROW), (3, "<p>no table</p>")], "page_id long, html string"
    )
    tables = html_tables(pages)
    chosen = {r["page_id"]: r["table_index"] for r in select_stats_table(tables).collect()}
    # page 1: the table with PLAYER and GP; page 2: no such table, so the largest; page 3: nothing
    assert chosen == {1: 1, 2: 1}
    flat = {}
    for r in flatten_headers(tables).collect():
        flat.setdefault((r["page_id"], r["table_index"]), {})[r["column_index"]] = r["name"]
    # Group cells spread over the columns they span; empty parts are skipped.
    assert flat[(2, 1)] == {0: "RK", 1: "PLAYER", 2: "Shooting_FG%", 3: "Shooting_3PM"}
    assert flat[(1, 1)] == {0: "RK", 1: "PLAYER", 2: "GP"}
