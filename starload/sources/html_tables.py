"""Rows of the n-th HTML table of stored web pages, with row and column spans expanded.

Pages are parsed where they are stored: ``mapInPandas`` runs Python's standard
``html.parser`` over Arrow batches of pages on the executors, so the work spreads
across page partitions and no page passes through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Functions of this module run in Python workers; ship the module with them
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_SCHEMA = "page_id bigint, row_index int, cells array<string>"


class _TableRows(HTMLParser):
    """Collects the rows of the table with a given document-order index.

    Tables are numbered by their start tags in document order, nested ones
    included.  Rows and cells belong to the innermost open table; text inside a
    cell, nested markup included, belongs to that cell.
    """

    def __init__(self, table_index: int):
        super().__init__(convert_charrefs=True)
        self.table_index = table_index
        self.tables_seen = 0
        self.stack: list[int] = []
        self.rows: list[list[tuple[str, int, int, bool]]] = []
        self.row: list[tuple[str, int, int, bool]] | None = None
        self.cell: list[str] | None = None
        self.cell_attrs: tuple[int, int, bool] = (1, 1, False)

    def _in_target(self) -> bool:
        return bool(self.stack) and self.stack[-1] == self.table_index

    def _close_cell(self) -> None:
        if self.cell is not None and self.row is not None:
            colspan, rowspan, is_td = self.cell_attrs
            self.row.append((" ".join("".join(self.cell).split()), colspan, rowspan, is_td))
        self.cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.stack.append(self.tables_seen)
            self.tables_seen += 1
            return
        if not self._in_target():
            if tag == "br" and self.cell is not None:
                self.cell.append(" ")
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            a = dict(attrs)
            self.cell = []
            self.cell_attrs = (_span(a.get("colspan")), _span(a.get("rowspan")), tag == "td")
        elif tag == "br" and self.cell is not None:
            self.cell.append(" ")

    def handle_endtag(self, tag):
        if tag == "table":
            if self._in_target():
                self._close_row()
            if self.stack:
                self.stack.pop()
            return
        if not self._in_target():
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.cell is not None and self.table_index in self.stack:
            self.cell.append(data)


def _span(value: str | None) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return max(n, 1)


def table_rows(html: str | None, table_index: int) -> list[list[str | None]]:
    """Data rows (rows with at least one ``<td>``) of one page's table, spans expanded."""
    if not html:
        return []
    parser = _TableRows(table_index)
    parser.feed(html)
    parser.close()
    parser._close_row()
    out: list[list[str | None]] = []
    pending: dict[int, list] = {}  # position -> [text, data rows still to fill]
    for raw in parser.rows:
        if not any(is_td for _, _, _, is_td in raw):
            continue
        cells: list[str | None] = []

        def fill_pending() -> None:
            while len(cells) in pending:
                slot = pending[len(cells)]
                cells.append(slot[0])
                slot[1] -= 1
                if slot[1] == 0:
                    del pending[len(cells) - 1]

        for text, colspan, rowspan, _ in raw:
            fill_pending()
            for _ in range(colspan):
                if rowspan > 1:
                    pending[len(cells)] = [text, rowspan - 1]
                cells.append(text)
        fill_pending()
        later = [p for p in pending if p > len(cells)]
        if later:
            # A span reaching past the end of a short row: pad the gap with nulls.
            while len(cells) <= max(later):
                if len(cells) in pending:
                    fill_pending()
                else:
                    cells.append(None)
        out.append(cells)
    return out


# Parsed rows are handed back to Spark in batches of at most this many rows, so a
# batch of pages with very many table rows never sits whole in Python memory.
OUTPUT_ROWS_PER_BATCH = 10_000


def html_table_rows(
    pages: DataFrame,
    html_col: str = "html",
    id_col: str = "page_id",
    table_index: int = 1,
    rows_per_batch: int = OUTPUT_ROWS_PER_BATCH,
) -> DataFrame:
    """``(page_id, row_index, cells)`` for every data row of table ``table_index`` of every page.

    Pages with fewer tables give no rows.  ``row_index`` counts data rows of a page
    from 0; header rows of ``<th>`` cells only are skipped.  A cell's text is all
    text inside it with entities decoded, ``<br>`` read as a space and every run
    of white space (no-break spaces included) collapsed to one space and trimmed.
    """

    def frame(ids: list, idx: list, cells: list) -> pd.DataFrame:
        return pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"), "row_index": pd.Series(idx, dtype="int32"), "cells": cells})

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, idx, cells = [], [], []
            for page_id, html in zip(batch[id_col], batch[html_col]):
                for i, row in enumerate(table_rows(html, table_index)):
                    ids.append(page_id)
                    idx.append(i)
                    cells.append(row)
                    if len(ids) >= rows_per_batch:
                        yield frame(ids, idx, cells)
                        ids, idx, cells = [], [], []
            if ids:
                yield frame(ids, idx, cells)

    return pages.select(pages[id_col].cast("bigint").alias(id_col), html_col).mapInPandas(parse, CELLS_SCHEMA)
