"""HTML tables of stored web pages, as Spark rows.

Pages are parsed on the executors with the standard library's forgiving
``html.parser`` inside ``mapInPandas`` (Arrow batches, one page at a time),
so broken markup, unclosed cells and entities never fail a job. Everything
after parsing (choosing a table, flattening headers, cells to rows) is
DataFrame work on the extracted arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("table_index", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("header_spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("n_rows", T.IntegerType()),
    ]
)
CELL_SCHEMA = "page_id long, table_index int, row_index int, column_index int, is_header boolean, text string"

_IGNORED = {"script", "style", "template"}
_SECTIONS = {"thead", "tbody", "tfoot"}
_SPAN = re.compile(r"\s*\+?([0-9]+)\s*")
#: Widest column span that browsers honour.
MAX_COLSPAN = 1000


@dataclass
class Cell:
    tag: str
    colspan: int
    rowspan: int
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.parts).strip()


@dataclass
class Row:
    """A table row; ``section`` numbers the head, body or foot it lies in."""

    section: int
    in_head: bool
    cells: list[Cell] = field(default_factory=list)


@dataclass
class Table:
    """A table with its own open row and cell, so a table inside a cell leaves both alone."""

    rows: list[Row] = field(default_factory=list)
    section: int = 0
    in_head: bool = False
    row: Row | None = None
    cell: Cell | None = None
    caption: bool = False

    def start_section(self, head: bool) -> None:
        self.row = self.cell = None
        self.caption = False
        self.section += 1
        self.in_head = head

    def start_row(self) -> None:
        self.cell = None
        self.caption = False
        self.row = Row(self.section, self.in_head)
        self.rows.append(self.row)

    def start_cell(self, tag: str, attributes: dict[str, str | None]) -> None:
        if self.row is None:
            self.start_row()
        self.cell = Cell(tag, min(_span(attributes.get("colspan")), MAX_COLSPAN), _span(attributes.get("rowspan")))
        self.row.cells.append(self.cell)

    def grid(self) -> Iterator[tuple[int, int, Cell]]:
        """``(row, column, cell)`` of every covered place; a cell stands in each place its spans cover."""
        reaching: dict[int, tuple[int, Cell]] = {}  # by column: further rows that a cell from above covers
        section = None
        for at, row in enumerate(self.rows):
            if row.section != section:
                reaching, section = {}, row.section
            places = {column: cell for column, (_, cell) in reaching.items()}
            below = {column: (more - 1, cell) for column, (more, cell) in reaching.items() if more > 1}
            column = 0
            for cell in row.cells:
                while column in places:
                    column += 1
                for covered in range(column, column + cell.colspan):
                    if covered not in places:
                        places[covered] = cell
                        if cell.rowspan > 1:
                            below[covered] = (cell.rowspan - 1, cell)
                column += cell.colspan
            reaching = below
            for column in sorted(places):
                yield at, column, places[column]


def _span(value: str | None) -> int:
    """A span attribute; missing, zero or invalid ones count as 1."""
    found = _SPAN.fullmatch(value or "")
    return max(1, int(found[1][:9])) if found else 1


class _TableParser(HTMLParser):
    """Collects every table in document order; optional end tags may be left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[Table] = []
        self.stack: list[Table] = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in _IGNORED:
            self.skip += 1
        elif tag == "table":
            # Only a cell or caption can hold a table; anywhere else the open table has ended.
            while self.stack and self.stack[-1].cell is None and not self.stack[-1].caption:
                self.stack.pop()
            self.tables.append(Table())
            self.stack.append(self.tables[-1])
        elif not self.stack:
            return
        elif tag == "caption":
            self.stack[-1].caption = True
        elif tag in _SECTIONS:
            self.stack[-1].start_section(tag == "thead")
        elif tag == "tr":
            self.stack[-1].start_row()
        elif tag in ("td", "th"):
            self.stack[-1].start_cell(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag in _IGNORED:
            self.skip = max(0, self.skip - 1)
        elif not self.stack:
            return
        elif tag == "table":
            self.stack.pop()
        elif tag == "caption":
            self.stack[-1].caption = False
        elif tag in _SECTIONS:
            self.stack[-1].start_section(False)
        elif tag == "tr":
            self.stack[-1].row = self.stack[-1].cell = None
        elif tag in ("td", "th"):
            self.stack[-1].cell = None

    def handle_data(self, data):
        if not self.skip and self.stack and self.stack[-1].cell is not None:
            self.stack[-1].cell.parts.append(data)


def page_tables(html: str | None) -> list[Table]:
    """Every table of a page, in the order in which they start."""
    parser = _TableParser()
    parser.feed(html or "")
    parser.close()
    return parser.tables


def parse_tables(html: str | None) -> list[tuple[list[list[str]], list[list[int]], list[list[str]]]]:
    """``(header rows, header spans, body rows)`` of every table, in document order.

    Header rows are the rows inside ``thead``, or, without a ``thead``, the
    leading rows made only of ``th`` cells; they keep their ``th`` texts.
    Body rows are the other rows with at least one ``td``; they keep their
    ``td`` texts. Texts are trimmed with entities decoded.
    """
    out = []
    for table in page_tables(html):
        rows = [row for row in table.rows if row.cells]
        has_head = any(row.in_head for row in rows)
        header, spans, body = [], [], []
        leading = True
        for row in rows:
            leading = leading and all(c.tag == "th" for c in row.cells)
            if row.in_head if has_head else leading:
                named = [c for c in row.cells if c.tag == "th"] or row.cells
                header.append([c.text for c in named])
                spans.append([c.colspan for c in named])
            elif any(c.tag == "td" for c in row.cells):
                body.append([c.text for c in row.cells if c.tag == "td"])
        out.append((header, spans, body))
    return out


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        recs = []
        for pid, html in zip(pdf["page_id"], pdf["html"]):
            for i, (header, spans, body) in enumerate(parse_tables(html)):
                recs.append((int(pid), i, header, spans, body, len(body)))
        yield pd.DataFrame(recs, columns=[f.name for f in TABLE_SCHEMA.fields])


def _lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["page_id", "table_index", "row_index", "column_index", "is_header", "text"]
    for pdf in batches:
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            cells = [
                (page_id, i, row, column, cell.tag == "th", cell.text)
                for i, table in enumerate(page_tables(html))
                for row, column, cell in table.grid()
            ]
            yield pd.DataFrame(cells, columns=columns)


def _pages(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).alias("html"))


def html_tables(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per ``(page_id, table_index)`` with header rows, spans and body rows."""
    return _pages(pages, id_col, html_col).mapInPandas(_extract, TABLE_SCHEMA)


def table_cells(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Every table laid out as a full grid: one row per covered place.

    A cell with row or column spans stands, with the same text, in every place it
    covers, and later cells move right past covered places. A row span ends with
    its head, body or foot. Row and column numbers start at 0, header rows included.
    """
    return _pages(pages, id_col, html_col).mapInPandas(_lay_out, CELL_SCHEMA)


def flattened_names() -> Column:
    """Column names of a table: header levels joined top-down by '_' over colspan-expanded cells.

    Columns are counted over the last header row; empty parts are skipped and
    the result is trimmed. A table without header rows has no names.
    """
    expanded = (
        "zip_with(header, header_spans, (r, s) -> "
        "flatten(zip_with(r, s, (x, y) -> array_repeat(x, coalesce(y, 1)))))"
    )
    return F.expr(
        f"coalesce(transform(try_element_at({expanded}, -1), (x, j) -> "
        f"trim(array_join(filter(transform({expanded}, row -> try_element_at(row, j + 1)), "
        f"t -> t IS NOT NULL AND trim(t) <> ''), '_'))), array())"
    )
