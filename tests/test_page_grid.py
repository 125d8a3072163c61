"""Tables laid out as grids: spans, nested tables and end tags that are left out."""

from __future__ import annotations

from formline.sources.html import page_tables, parse_tables, table_cells


def _grid(html: str, table: int = 0) -> list[list[str | None]]:
    """Texts by row and column; None where no cell stands."""
    places = {(row, column): cell.text for row, column, cell in page_tables(html)[table].grid()}
    width = max((column for _, column in places), default=-1) + 1
    return [[places.get((row, column)) for column in range(width)] for row in range(len(page_tables(html)[table].rows))]


def test_spans_cover_places_and_move_later_cells():
    html = (
        "<table><tr><th rowspan=2>a<th colspan=2>b<th>c<tr><td>d<td>e<td>f"
        "<tr><td colspan='x'>g<td rowspan=0>h<td colspan=2>i</table>"
    )
    assert _grid(html) == [["a", "b", "b", "c"], ["a", "d", "e", "f"], ["g", "h", "i", "i"]]


def test_row_spans_end_with_their_section():
    html = "<table><thead><tr><th rowspan=9>a<th>b<tbody><tr><td>c<td rowspan=3>d<tr><td>e<tfoot><tr><td>f</table>"
    assert _grid(html) == [["a", "b"], ["c", "d"], ["e", "d"], ["f", None]]


def test_crossing_spans_keep_the_earlier_cell():
    assert _grid("<table><tr><td>a<td rowspan=2>b<tr><td colspan=3>c</table>") == [["a", "b", None], ["c", "b", "c"]]


def test_a_table_in_a_cell_leaves_the_outer_row_whole():
    html = "<table><tr><td>one <table><tr><td>in<td>ner</table> more<td>two<tr><td>three</table>"
    assert _grid(html) == [["one  more", "two"], ["three", None]]
    assert _grid(html, 1) == [["in", "ner"]]
    assert [body for _, _, body in parse_tables(html)] == [[["one  more", "two"], ["three"]], [["in", "ner"]]]


def test_left_out_end_tags_change_nothing():
    short = "<table><thead><tr><th>a<th>b<tbody><tr><td>1<td>2<tr><td>3<td>4</table>"
    full = (
        "<table><thead><tr><th>a</th><th>b</th></tr></thead><tbody><tr><td>1</td><td>2</td></tr>"
        "<tr><td>3</td><td>4</td></tr></tbody></table>"
    )
    assert _grid(short) == _grid(full) and parse_tables(short) == parse_tables(full)
    assert len(page_tables("<table><tr><td>a</td></tr><table><tr><td>b</table>")) == 2


def test_cells_of_stored_pages(spark):
    pages = [(1, "<table><tr><th> A &amp; B </th></tr><tr></tr><tr><td></td></tr></table>"), (2, "<p>none</p>"), (3, None)]
    cells = table_cells(spark.createDataFrame(pages, "page_id long, html string")).collect()
    assert sorted(map(tuple, cells)) == [(1, 0, 0, 0, True, "A & B"), (1, 0, 2, 0, False, "")]
