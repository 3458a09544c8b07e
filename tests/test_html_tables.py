"""Directory tables from stored pages: spans, header rows, nested tables and text clean-up.

The pages below are made up for the test.
"""

from __future__ import annotations

from starload.sources.html_tables import html_table_rows, table_rows

PAGE = """<html><body>
<table class="nav"><tr><td>decoy</td><td>x</td></tr></table>
<table>
<tr><th>Name</th><th>Common</th><th>Region</th><th>Type</th></tr>
<tr><th colspan="4">Section A</th></tr>
<tr><td><a href="/a">Alder&nbsp;College</a></td><td>Alder<sup>[a]</sup></td><td rowspan="2">KA</td><td>Public</td></tr>
<tr><td>Birch   University</td><td>Birch<br/>North</td><td>Private &amp; co</td></tr>
<tr><th>Cedar</th><td colspan="2">Indep</td><td>It&#39;s</td></tr>
<tr><td>Outer<table><tr><td>inner cell</td></tr></table></td><td>B</td><td>C</td><td>D</td></tr>
</table>
<table><tr><td>third</td></tr></table>
</body></html>"""


def test_spans_headers_and_text():
    rows = table_rows(PAGE, 1)
    assert rows[0] == ["Alder College", "Alder[a]", "KA", "Public"]
    assert rows[1] == ["Birch University", "Birch North", "KA", "Private & co"]
    assert rows[2] == ["Cedar", "Indep", "Indep", "It's"]
    assert rows[3] == ["Outerinner cell", "B", "C", "D"]
    assert len(rows) == 4


def test_pages_without_the_table_give_no_rows():
    assert table_rows("<html><body><p>Service unavailable</p></body></html>", 1) == []
    assert table_rows("<table><tr><td>only one</td></tr></table>", 1) == []
    assert table_rows(None, 1) == []


def test_rows_per_page_in_spark(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<html>503</html>"), (3, PAGE)], "page_id bigint, html string")
    out = html_table_rows(pages).collect()
    assert sorted((r["page_id"], r["row_index"]) for r in out) == [(1, i) for i in range(4)] + [(3, i) for i in range(4)]


def test_many_rows_come_back_in_several_batches(spark):
    from starload.sources.html_tables import html_table_rows

    def page(prefix):
        body = "".join(f"<tr><td>{i}</td><td>{prefix}{i}</td></tr>" for i in range(50))
        return f"<table><tr><td>menu</td></tr></table><table><tr><th>n</th><th>name</th></tr>{body}</table>"

    pages = spark.createDataFrame([(1, page("r")), (2, page("s")), (3, "<p>none</p>")], "page_id bigint, html string")
    rows = html_table_rows(pages.coalesce(1), "html", "page_id", 1, rows_per_batch=7).collect()
    assert len(rows) == 100
    assert sorted((r["page_id"], r["row_index"]) for r in rows) == [(p, i) for p in (1, 2) for i in range(50)]
    assert all(r["cells"] == [str(r["row_index"]), ("r" if r["page_id"] == 1 else "s") + str(r["row_index"])] for r in rows)
