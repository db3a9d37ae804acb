"""From stored pages to tables: anchors, fragments, table rows and cells.

Each page is read once, inside an Arrow batch function on the executors
(``mapInArrow``), and turned into rows of links, or into one record that holds
its tables; everything after that is Spark's own functions.  Only the columns the pass needs are selected before it, since
Catalyst cannot prune through a Python function.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions import html as H
from tipoff.functions.scalars import coerce_numeric, date_from_key, season_from_href, to_int
from tipoff.session import ship_package, spread_small

# Class tokens of repeated header rows inside box-score tables.
HEADER_ROW_CLASSES = ("over_header", "thead")

# Ids of the tables the parse job reads: the line score and each team's two box scores.
TABLE_ID_PATTERN = r"^(line_score|box-.+-game-(basic|advanced))$"
BOX_TABLE_PATTERN = r"^box-(.+)-game-(basic|advanced)$"

# The navigation block whose second link names the season.
NAV_BLOCK = "#bottom_nav_container"

# The headline's points, away side first.
HEADLINE_POINTS = "#content .score-card .pts"

PAGES_AT_ONCE = 64


def few_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in small slices, so that a task holds the tables of few pages at a time, however many it is given."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _strings(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def _anchor_task(key_cols: list[str], html_col: str):
    def run(batches):
        for batch in few_pages(batches):
            keys = {c: _strings(batch, c) for c in key_cols}
            pages = _strings(batch, html_col)
            out = {c: [] for c in key_cols}
            pos, href = [], []
            for i, text in enumerate(pages):
                for j, h in enumerate(H.page_anchors(text)):
                    for c in key_cols:
                        out[c].append(keys[c][i])
                    pos.append(j)
                    href.append(h)
            cols = [pa.array(out[c], type=batch.schema.field(c).type) for c in key_cols]
            cols += [pa.array(pos, type=pa.int32()), pa.array(href, type=pa.string())]
            yield pa.RecordBatch.from_arrays(cols, names=key_cols + ["pos", "href"])

    return run


def anchors(pages: DataFrame, keys: list[str], html: str = "html", spread: bool = True) -> DataFrame:
    """One row per ``<a>`` start tag: the keys, its position and its href.

    ``spread`` spreads a small batch input over the cores; streaming inputs
    pass False and keep the partitioning of their micro-batches.
    """
    ship_package(pages.sparkSession)
    base = pages.select(*keys, html)
    if spread:
        base = spread_small(base, base)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema.fields if f.name in keys)
    return base.mapInArrow(_anchor_task(list(keys), html), f"{schema}, pos int, href string")


def extract_links(pages: DataFrame) -> DataFrame:
    """Every anchor's href in document order on each successfully fetched page."""
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    return anchors(ok, ["page_id", "kind", "page_key"])


def _fragment_task(selector: str):
    def run(batches):
        for batch in few_pages(batches):
            ids = _strings(batch, "page_id")
            keys = _strings(batch, "page_key")
            frags = [H.inner_source(t, selector) for t in _strings(batch, "html")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.string()), pa.array(frags, pa.string())],
                names=["page_id", "page_key", "fragment"],
            )

    return run


def select_fragment(pages: DataFrame, selector: str = NAV_BLOCK) -> DataFrame:
    """Inner source of the first element that ``selector`` picks, one row per page id.

    Fragments are computed before duplicates are removed, so the shuffle for
    the de-duplication carries fragments, not whole pages.
    """
    ship_package(pages.sparkSession)
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id", "page_key", "html")
    ok = spread_small(ok, ok)
    frags = ok.mapInArrow(_fragment_task(selector), "page_id bigint, page_key string, fragment string")
    return frags.dropDuplicates(["page_id"])


def _nav_task(selector: str, position: int):
    def run(batches):
        for batch in few_pages(batches):
            keys = _strings(batch, "page_key")
            hrefs = []
            for text in _strings(batch, "html"):
                frag = H.inner_source(text, selector)
                links = H.page_anchors(frag) if frag is not None else []
                hrefs.append(links[position] if len(links) > position else None)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(hrefs, pa.string())],
                                             names=["page_key", "href"])

    return run


def nav_link(pages: DataFrame, selector: str = NAV_BLOCK, position: int = 1) -> DataFrame:
    """Per page, the href of the anchor at ``position`` inside the element."""
    ship_package(pages.sparkSession)
    return pages.select("page_key", "html").mapInArrow(_nav_task(selector, position), "page_key string, href string")


def page_season(pages: DataFrame) -> DataFrame:
    """Season of each page, from the second link of its navigation block."""
    return nav_link(pages).select("page_key", season_from_href(F.col("href")).alias("season"))


def page_date(pages: DataFrame) -> DataFrame:
    """Game date of each page from the first eight characters of its key."""
    return pages.select("page_key", date_from_key(F.col("page_key")).alias("date"))


def _rows_task(removed: frozenset[str]):
    def run(batches):
        for batch in few_pages(batches):
            keys = _strings(batch, "page_key")
            k_out, t_out, r_out, l_out, n_out = [], [], [], [], []
            for key, text in zip(keys, _strings(batch, "html")):
                reader = H.read_page(text, tables=True)
                for table in H.first_tables(reader, closed_only=False):
                    for idx, row in enumerate(table.rows):
                        if row.classes & removed:
                            continue
                        k_out.append(key)
                        t_out.append(table.table_id)
                        r_out.append(idx)
                        l_out.append(row.cells[0].text if row.cells else "")
                        n_out.append(len(row.cells))
            yield pa.RecordBatch.from_arrays(
                [pa.array(k_out, pa.string()), pa.array(t_out, pa.string()), pa.array(r_out, pa.int32()),
                 pa.array(l_out, pa.string()), pa.array(n_out, pa.int32())],
                names=["page_key", "table_id", "row_idx", "label", "n_cells"],
            )

    return run


def drop_header_rows(pages: DataFrame, classes: tuple[str, ...] = HEADER_ROW_CLASSES) -> DataFrame:
    """Rows of id'd tables that survive removal of repeated header rows.

    ``row_idx`` numbers every row of the table in source order before removal.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_key", "html").mapInArrow(
        _rows_task(frozenset(classes)), "page_key string, table_id string, row_idx int, label string, n_cells int"
    )


RECORD_SCHEMA = ("page_key string, nav_link string, tables array<struct<table_id string, links array<string>, "
                 "columns array<struct<header string, texts array<string>>>>>")
_TABLES = pa.list_(pa.struct([
    ("table_id", pa.string()), ("links", pa.list_(pa.string())),
    ("columns", pa.list_(pa.struct([("header", pa.string()), ("texts", pa.list_(pa.string()))])))]))


def _record(table: H.Table, removed: frozenset[str]) -> dict:
    header, rows, links = H.header_body_and_links(table, removed)
    return {"table_id": table.table_id, "links": links,
            "columns": [{"header": name, "texts": texts} for name, *texts in zip(header, *rows)]}


def _records_task(id_pattern: str, removed: frozenset[str], nav_position: int | None):
    wanted = re.compile(id_pattern)

    def run(batches):
        for batch in few_pages(batches):
            navs, records = [], []
            for text in _strings(batch, "html"):
                reader = H.read_page(text, selector=NAV_BLOCK if nav_position is not None else None, tables=True)
                links = H.page_anchors(reader.fragment) if reader.fragment is not None else []
                navs.append(links[nav_position] if nav_position is not None and len(links) > nav_position else None)
                records.append([_record(t, removed) for t in H.first_tables(reader, closed_only=True) if wanted.search(t.table_id)])
            yield pa.RecordBatch.from_arrays([pa.array(_strings(batch, "page_key"), pa.string()), pa.array(navs, pa.string()),
                                              pa.array(records, _TABLES)], names=["page_key", "nav_link", "tables"])

    return run


def page_records(pages: DataFrame, id_pattern: str = TABLE_ID_PATTERN, classes: tuple[str, ...] = HEADER_ROW_CLASSES,
                 nav_position: int | None = 1) -> DataFrame:
    """One row per page with all that the parse needs of it, so that no later step has to bring its cells together again.

    ``tables`` holds the wanted tables in document order, each by columns:
    header and texts, row by row, and the first link in every row's first
    cell.  ``nav_link`` is the href of the anchor at ``nav_position`` in the
    navigation block, which names the season; NULL if not asked for.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_key", "html").mapInArrow(_records_task(id_pattern, frozenset(classes), nav_position), RECORD_SCHEMA)


def extract_tables(pages: DataFrame, id_pattern: str = TABLE_ID_PATTERN) -> DataFrame:
    """Cells of the line-score and box-score tables, one row per position."""
    columns = page_records(pages, id_pattern, nav_position=None).select("page_key", F.inline("tables")).select(
        "page_key", "table_id", F.posexplode("columns").alias("col_idx", "column"))
    cells = columns.select("page_key", "table_id", "col_idx", "column.header", F.posexplode("column.texts").alias("row_idx", "text"))
    return cells.select("page_key", "table_id", "row_idx", "col_idx", "header", "text")


def table_columns(table_id: Column | str) -> Column:
    """Columns of the record's table with that id; NULL if it has none or the table has no rows."""
    found = F.filter("tables", lambda t: (t["table_id"] == table_id) & (F.size(t["links"]) > 0))
    return F.get(found, 0)["columns"]


def sides() -> Column:
    """Team (first column) and points (last column) of each row of the record's line score, away side first."""
    columns = table_columns("line_score")
    last = F.get(columns, F.size(columns) - 1)["texts"]
    rows = F.zip_with(F.get(columns, 0)["texts"], last, lambda team, points: F.struct(team.alias("team"), to_int(points).alias("total")))
    return F.coalesce(rows, F.array().cast("array<struct<team string, total int>>"))


def record_season() -> Column:
    """The record's season, from the link in its navigation block."""
    return season_from_href(F.col("nav_link"))


def line_scores(records: DataFrame) -> DataFrame:
    """Team code and final points per line-score row."""
    rows = records.select("page_key", sides().alias("_s")).select("page_key", F.posexplode("_s").alias("side", "_s"))
    return rows.select("page_key", "side", "_s.team", "_s.total")


def box_tables(records: DataFrame) -> DataFrame:
    """Box-score tables of the line-score teams, one row per table: page, its season link, team, kind, links and columns."""
    tables = records.withColumn("_teams", F.transform(sides(), lambda s: s["team"])).select(
        "page_key", "nav_link", "_teams", F.inline("tables"))
    team, kind = (F.regexp_extract("table_id", BOX_TABLE_PATTERN, i) for i in (1, 2))
    boxes = tables.where(F.col("table_id").rlike(BOX_TABLE_PATTERN) & F.array_contains("_teams", team))
    return boxes.select("page_key", "nav_link", team.alias("team"), kind.alias("kind"), "links", "columns")


def box_stats(records: DataFrame) -> DataFrame:
    """Numeric box-score values of the line-score teams, one row per stat cell."""
    columns = box_tables(records).select("page_key", "team", "kind", F.get("columns", F.lit(0))["texts"].alias("_players"),
                                         F.posexplode("columns").alias("col_idx", "_c")).where("col_idx >= 1")
    cells = columns.select("page_key", "team", "kind", "col_idx", F.lower("_c.header").alias("stat"),
                           F.posexplode(F.arrays_zip("_players", F.col("_c.texts").alias("text"))).alias("row_idx", "_t"))
    return cells.select("page_key", "team", "kind", "row_idx", "col_idx", F.col("_t._players").alias("player"), "stat",
                        coerce_numeric(F.col("_t.text")).alias("value"))
