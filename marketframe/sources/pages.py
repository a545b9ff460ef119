"""Decoding of landed page bodies and the per-page select step.

The select step is the only Python that touches page bodies. It runs inside
``mapInArrow`` over Arrow batches, so it is partitioned with the scan and needs
no shuffle unless the scan gives fewer tasks than cores (see
:func:`spread_for_parsing`). For each page it decodes the bytes (UTF-8, then the traditional
Chinese code page CP950) and returns the raw strings of the few elements a job
reads, in document order. Everything after that (header matching, number and
date parsing, winners per key, joins) is done with Spark expressions.
"""

from __future__ import annotations

from typing import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.session import ensure_importable, ensure_small_batches
from marketframe.sources.markup import Node, cells_of_row, parse_html, rows_of_table, table_texts

# Charsets tried in order when decoding a body.
CHARSETS = ("utf-8", "cp950")
# Bytes of bodies whose extracted strings are gathered before they are handed on. As Python objects they take many times that.
GATHERED = 1 << 20


def decode_body(body: bytes | None) -> tuple[str | None, str | None]:
    """Return (charset, text) for the first charset that decodes strictly."""
    if body is None:
        return None, None
    for charset in CHARSETS:
        try:
            return charset, bytes(body).decode(charset)
        except UnicodeDecodeError:
            continue
    return None, None


def spread_for_parsing(df: DataFrame, key: str) -> DataFrame:
    """Give the parse at least one task per core.

    Parsing a page costs milliseconds of CPU per few kilobytes, far more than
    moving those bytes through a shuffle. A large scan already yields many
    partitions and is parsed where it is read; a scan with fewer partitions than
    the cluster has cores (one big row group, say) is hash-partitioned on
    ``key`` first so that no single task parses it all. The partition count is
    explicit, so adaptive execution does not coalesce it back into one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def select_step(df: DataFrame, layout: Callable[[str], dict], fields: T.StructType,
                keep: list[str], body_col: str = "body", decode: bool = True, spread: bool = True) -> DataFrame:
    """Apply ``layout`` to each body of ``df``.

    The result has the ``keep`` columns, ``charset`` (null when the body could
    not be decoded), ``parsed`` (false when decoding or the layout failed) and
    the fields of ``fields``, which are null when ``parsed`` is false.

    With ``spread`` (for inputs read straight from a table) the first ``keep``
    column, a page or archive id, spreads the work over tasks when the scan
    has fewer partitions than cores. Inputs that come out of a shuffle are
    already split by adaptive execution and pass ``spread=False``.
    """
    ensure_importable(df.sparkSession)
    ensure_small_batches(df.sparkSession)
    df = df.select(*keep, body_col)
    if spread:
        df = spread_for_parsing(df, keep[0])
    out_schema = T.StructType(
        [df.schema[c] for c in keep]
        + [T.StructField("charset", T.StringType()), T.StructField("parsed", T.BooleanType())]
        + list(fields.fields))
    arrow_schema = to_arrow_schema(out_schema, timestamp_utc=False)
    field_names = [f.name for f in fields.fields]

    def record(kept: dict, body) -> dict:
        charset, text = decode_body(body) if decode else (None, body)
        rec = kept | {"charset": charset, "parsed": False}
        if text is not None:
            try:
                rec |= layout(text)
                rec["parsed"] = True
            except Exception:
                rec |= dict.fromkeys(field_names)
        return rec

    def run(batches):
        for batch in batches:
            rows, size = [], 0
            for i, body in enumerate(batch.column(body_col)):
                body = body.as_py()
                rows.append(record({c: batch.column(c)[i].as_py() for c in keep}, body))
                size += len(body or ())
                if size >= GATHERED:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def decoded_pages(df: DataFrame, keep: list[str]) -> DataFrame:
    """Only decode: ``keep`` columns plus ``charset`` and ``text``."""
    return select_step(df, lambda text: {"text": text},
                       T.StructType([T.StructField("text", T.StringType())]), keep)


# ---------------------------------------------------------------------------
# Layouts. Each takes decoded text and returns raw strings, nothing typed.
# ---------------------------------------------------------------------------

def _text_or_none(node: Node | None) -> str | None:
    return None if node is None else node.text()


CELL = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("script", T.StringType()),
])

BROKER_FIELDS = T.StructType([
    T.StructField("has_main", T.BooleanType()),
    T.StructField("t11", T.StringType()),
    T.StructField("tables", T.ArrayType(T.ArrayType(T.ArrayType(CELL)))),
])


def _cell(node: Node) -> dict:
    link = node.find("a")
    script = node.find("script")
    return {"text": node.text(), "link": _text_or_none(link),
            "script": None if script is None else script.raw_text()}


def broker_layout(text: str) -> dict:
    """Broker branch page: the first ``div.t11`` text and the tables nested in
    ``table#oMainTable`` (rows of cells, each with its text, first link text and
    first script text)."""
    root = parse_html(text)
    main = root.find("table", id="oMainTable")
    t11 = root.find("div", cls="t11")
    tables = []
    if main is not None:
        for table in main.find_all("table"):
            tables.append([[_cell(c) for c in cells_of_row(r)] for r in rows_of_table(table)])
    return {"has_main": main is not None, "t11": _text_or_none(t11), "tables": tables}


T11_FIELDS = T.StructType([T.StructField("t11", T.StringType())])


def t11_layout(text: str) -> dict:
    """Calendar probe page: the text of the first ``div.t11``."""
    return {"t11": _text_or_none(parse_html(text).find("div", cls="t11"))}


TABLES_FIELDS = T.StructType([
    T.StructField("tables", T.ArrayType(T.ArrayType(T.ArrayType(
        T.StructType([T.StructField("tag", T.StringType()), T.StructField("text", T.StringType())]))))),
])


def tables_layout(text: str) -> dict:
    """Every table in document order, as rows of (cell tag, cell text)."""
    return {"tables": table_texts(text)}


ARTICLE_FIELDS = T.StructType([
    T.StructField("headline", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("time_text", T.StringType()),
    T.StructField("p_nodes", T.ArrayType(T.StringType())),
])


def article_layout(text: str) -> dict:
    """News article: headline, tag spans, first ``time`` text and the direct
    text nodes of every ``p``."""
    root = parse_html(text)
    headline = root.find("h1", attr=("itemprop", "headline"))
    tags = [s.text() for s in root.find_all("span", cls="_1E-R")]
    time = root.find("time")
    nodes = [t for p in root.find_all("p") for t in p.own_texts()]
    return {"headline": _text_or_none(headline), "tags": tags, "time_text": _text_or_none(time),
            "p_nodes": nodes}


COMMODITY_FIELDS = T.StructType([
    T.StructField("material", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("td", T.StringType()), T.StructField("a", T.StringType())]))),
    T.StructField("tds", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(T.StringType())),
])


def _material(root: Node) -> str | None:
    for div in root.find_all("div", cls="detect_title"):
        for h2 in div.child_elements("h2"):
            return h2.text()
    return None


def commodity_layout(text: str) -> dict:
    """Commodity price page: the title ``h2`` and, per row of
    ``div#Panel1 > div.div_content > div > table``, the first cell text and the
    first link text; also all cell texts and all link texts under ``#Panel1``
    in document order (for the second page layout)."""
    root = parse_html(text)
    panel = root.find(id="Panel1")
    rows, tds, links = [], [], []
    if panel is not None:
        if panel.tag == "div":
            for content in panel.child_elements("div"):
                if "div_content" not in content.classes:
                    continue
                for inner in content.child_elements("div"):
                    for table in inner.child_elements("table"):
                        for row in rows_of_table(table):
                            td = row.find("td")
                            a = row.find("a")
                            rows.append({"td": _text_or_none(td), "a": _text_or_none(a)})
        tds = [td.text() for td in panel.find_all("td")]
        links = [a.text() for a in panel.find_all("a")]
    return {"material": _material(root), "rows": rows, "tds": tds, "links": links}


INDEX_FIELDS = T.StructType([
    T.StructField("rows", T.ArrayType(T.ArrayType(CELL))),
])


def first_table_layout(text: str) -> dict:
    """The rows of the first table, each cell with its text and first link text."""
    table = parse_html(text).find("table")
    rows = [] if table is None else [[_cell(c) for c in cells_of_row(r)] for r in rows_of_table(table)]
    return {"rows": rows}


LINK_FIELDS = T.StructType([T.StructField("href", T.StringType())])


def first_link_layout(text: str) -> dict:
    """The href of the first ``a`` element that has one."""
    for a in parse_html(text).find_all("a"):
        if "href" in a.attrs:
            return {"href": a.attrs["href"]}
    return {"href": None}


OPTION = T.StructType([T.StructField("value", T.StringType()), T.StructField("text", T.StringType())])
OPTIONS_FIELDS = T.StructType([
    T.StructField("has_select", T.BooleanType()),
    T.StructField("options", T.ArrayType(OPTION)),
])


def options_layout(select_id: str | None = None) -> Callable[[str], dict]:
    """Options of ``select#select_id`` (of the whole page when no id is given)."""
    def layout(text: str) -> dict:
        root = parse_html(text)
        scope = root if select_id is None else root.find("select", id=select_id)
        if scope is None:
            return {"has_select": False, "options": []}
        return {"has_select": True,
                "options": [{"value": o.attrs.get("value"), "text": o.text()} for o in scope.find_all("option")]}
    return layout


LINK = T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])
INDUSTRY_FIELDS = T.StructType([
    T.StructField("chains", T.ArrayType(T.StructType([
        T.StructField("stream", T.StringType()),
        T.StructField("panels", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()), T.StructField("title", T.StringType())]))),
    ]))),
    T.StructField("sub_panels", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("entries", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()), T.StructField("text", T.StringType())]))),
    ]))),
    T.StructField("lists", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()), T.StructField("links", T.ArrayType(LINK))]))),
])


def industry_layout(text: str) -> dict:
    """Industry chain page: chain panels per ``.chain`` (or the whole page),
    sub-industry panels with their entries, and company link lists by id."""
    root = parse_html(text)
    scopes = root.find_all(cls="chain") or [root]
    chains = []
    for scope in scopes:
        stream = ""
        if scope is not root:
            title = scope.find(cls="chain-title", outside="chain-company")
            stream = "" if title is None else title.text()
        panels = []
        for group in scope.find_all(cls="chain-company"):
            for panel in group.find_all(cls="company-chain-panel"):
                title = panel.find(cls="chain-title")
                panels.append({"id": panel.attrs.get("id"),
                               "title": panel.text() if title is None else title.text()})
        chains.append({"stream": stream, "panels": panels})
    sub_panels, lists = [], []
    for node in root.iter():
        ident = node.attrs.get("id") or ""
        if ident.startswith("sc-ind-pnl_"):
            entries = [{"id": e.attrs.get("id"), "text": e.text()} for e in node.iter()
                       if any(c.startswith("subchain") for c in e.classes)]
            sub_panels.append({"id": ident, "entries": entries})
        elif ident.startswith("sc_company_") or ident.startswith("companyList_"):
            links = [{"href": a.attrs.get("href"), "text": a.text()}
                     for a in node.find_all(cls="company-text-over")]
            lists.append({"id": ident, "links": links})
    return {"chains": chains, "sub_panels": sub_panels, "lists": lists}


STATEMENT_CELL = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("en", T.StringType()),
    T.StructField("zh", T.StringType()),
    T.StructField("amt", T.BooleanType()),
])
STATEMENT_FIELDS = T.StructType([
    T.StructField("tables", T.ArrayType(T.ArrayType(T.ArrayType(STATEMENT_CELL)))),
])


def _statement_cell(node: Node) -> dict:
    en = node.find(cls="en")
    zh = node.find(cls="zh")
    return {"tag": node.tag, "text": node.text(), "en": _text_or_none(en), "zh": _text_or_none(zh),
            "amt": "amt" in node.classes}


def statement_layout(text: str) -> dict:
    """Filing document: every table as rows of cells with their text, first
    ``.en`` and ``.zh`` texts and whether the cell is an ``.amt`` cell."""
    root = parse_html(text)
    return {"tables": [[[_statement_cell(c) for c in cells_of_row(r)] for r in rows_of_table(t)]
                       for t in root.find_all("table")]}
