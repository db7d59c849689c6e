"""Page extractors: landed HTML to raw string fields, one pass per page.

Each extractor is a ``mapInArrow`` function over ``(page_id, html)`` batches.
It walks the page tree once and returns the texts and attributes the jobs need
as nested arrays of strings. Everything that turns those strings into typed
values (dates, integers, decimals, ids, sentinels) happens afterwards in
Catalyst expressions (see ``statforge.functions.text``), so the Python side
stays a small, per-page helper and the typed logic stays JVM-side.

``mapInArrow`` runs its function exactly once per input row, so an extracted
frame can be branched into several outputs without re-parsing pages, provided
it is staged once (see ``statforge.plans.staging``).
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from statforge.config import FILTER_LINK_KEYWORDS, FORMAT_PATTERN
from statforge.functions import dom
from statforge.session import ship_package

S, I, L, B = StringType(), IntegerType(), LongType(), BooleanType()


def _st(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


RESULTS_FIELDS = _st(
    ("page_id", L),
    ("pagination", _st(("data_total", S), ("data_pages", S), ("text", S))),
    ("blocks", ArrayType(_st(("block", I), ("heading", S)))),
    ("rows", ArrayType(_st(
        ("pos", I), ("block", I), ("teams", ArrayType(S)), ("scores", ArrayType(S)), ("event", S), ("href", S),
    ))),
)

MATCH_FIELDS = _st(
    ("page_id", L),
    ("date_text", S), ("time_text", S), ("event_text", S),
    ("stage_link_found", B), ("stage_link_text", S), ("banner_text", S),
    ("veto_text", S), ("page_best_of", S),
    ("lineups", ArrayType(ArrayType(S))),
    ("holders", ArrayType(_st(("pos", I), ("has_name", B), ("name", S), ("scores", ArrayType(S))))),
    ("n_sections", I),
    ("stats", ArrayType(_st(
        ("map_order", I), ("team", I), ("side", S), ("row", I), ("name", S),
        ("kd", S), ("adr", S), ("kast", S), ("rating", S),
    ))),
)

BOARD_FIELDS = _st(
    ("page_id", L),
    ("has_table", B),
    ("rows", ArrayType(_st(
        ("rank", I), ("n_cells", I),
        ("c0_link_text", S), ("c0_link_href", S), ("c0_flag", S),
        ("c1_text", S), ("c1_link_text", S), ("c1_link_href", S),
        ("texts", ArrayType(S)),
    ))),
)

PROFILE_FIELDS = _st(
    ("page_id", L),
    ("items", ArrayType(_st(("section", S), ("ordinal", I), ("key", S), ("value", S)))),
    ("links", ArrayType(_st(("pos", I), ("href", S), ("text", S)))),
)

_FORMAT_RE = re.compile(FORMAT_PATTERN)


def _text_or_none(node):
    return None if node is None else node.text()


def results_page(root: dom.Node) -> dict:
    pag = root.select_one(".pagination-data")
    pagination = None
    if pag is not None:
        pagination = {"data_total": pag.get("data-total"), "data_pages": pag.get("data-pages"), "text": pag.text()}
    blocks, rows, pos = [], [], 0
    for b, sub in enumerate(root.select(".results-sublist")):
        blocks.append({"block": b, "heading": _text_or_none(sub.select_one(".standard-headline"))})
        for a in sub.select(".result-con a.a-reset"):
            rows.append({
                "pos": pos,
                "block": b,
                "teams": [t.text() for t in a.select(".team")],
                "scores": [s.text() for s in a.select(".result-score span")],
                "event": _text_or_none(a.select_one(".event-name")),
                "href": a.get("href"),
            })
            pos += 1
    return {"pagination": pagination, "blocks": blocks, "rows": rows}


def _first_trad(cells):
    for c in cells:
        if "traditional-data" in c.classes:
            return c
    return cells[0] if cells else None


def _stat_cells(tr: dom.Node) -> tuple[dom.Node | None, ...]:
    """Name, kills and deaths, damage, participation and rating of a player row."""
    return (
        tr.select_one(".player-nick"), _first_trad(tr.select(".kd")), _first_trad(tr.select(".adr")),
        _first_trad(tr.select(".kast")), tr.select_one("td.rating"),
    )


def _stat_rows(table: dom.Node) -> tuple[dom.Node | None, ...]:
    """The cells of all player rows of a table, row after row."""
    return tuple(cell for tr in table.select("tbody tr") for cell in _stat_cells(tr))


def _stat_texts(table: dom.Node) -> list[list[str | None]]:
    if table.inside("tbody"):  # which rows count then depends on more than the table
        return [tr.texts_of(_stat_cells) for tr in table.select("tbody tr")]
    texts = table.texts_of(_stat_rows)
    return [texts[i:i + 5] for i in range(0, len(texts), 5)]


def _best_of(root: dom.Node) -> str | None:
    """The number of maps that the page text first names; it mostly stands near the top."""
    texts = root.strings()
    for some in (texts[:100], texts):
        if m := _FORMAT_RE.search(" ".join([s for t in some if (s := t.strip())])):
            return m.group(1)
    return None


def match_page(root: dom.Node) -> dict:
    stage_link = root.select_one(".timeAndEvent .preposition + a")
    banner = root.select_one(".timeAndEvent")
    veto = root.select_one(".veto-box .standard-box")
    lineups = [[n.text() for n in lu.select(".flagAlign .text-ellipsis")] for lu in root.select(".lineups .lineup")]
    holders = []
    for i, h in enumerate(root.select(".mapholder"), start=1):
        name = h.select_one(".mapname")
        holders.append({
            "pos": i,
            "has_name": name is not None,
            "name": None if name is None else name.text(),
            "scores": [s.text() for s in h.select(".results-team-score")],
        })
    ms = root.select_one(".matchstats")
    sections = [] if ms is None else [c for c in ms.elements() if c.tag == "div" and "stats-content" in c.classes]
    # Rows with a nick, keyed by (section, team, side, nick): a repeated key on a page keeps its last row.
    stats = {}
    for order, sec in enumerate(sections):
        for side, cls in (("both", "totalstats"), ("ct", "ctstats"), ("t", "tstats")):
            for team, table in enumerate(sec.find_all("table", cls)[:2], start=1):
                for r, (name, kd, adr, kast, rating) in enumerate(_stat_texts(table)):
                    if not name:
                        continue
                    stats[(order, team, side, name)] = {
                        "map_order": order,
                        "team": team,
                        "side": side,
                        "row": r,
                        "name": name,
                        "kd": kd,
                        "adr": adr,
                        "kast": kast,
                        "rating": rating,
                    }
    return {
        "date_text": _text_or_none(root.select_one(".timeAndEvent .date")),
        "time_text": _text_or_none(root.select_one(".timeAndEvent .time")),
        "event_text": _text_or_none(root.select_one(".timeAndEvent .text-ellipsis")),
        "stage_link_found": stage_link is not None,
        "stage_link_text": _text_or_none(stage_link),
        "banner_text": None if banner is None else banner.text(" "),
        "veto_text": None if veto is None else veto.text(" "),
        "page_best_of": _best_of(root),
        "lineups": lineups,
        "holders": holders,
        "n_sections": len(sections),
        "stats": list(stats.values()),
    }


def board_page(root: dom.Node) -> dict:
    table = root.select_one("table.stats-table")
    if table is None:
        return {"has_table": False, "rows": []}
    rows = []
    for rank, tr in enumerate(table.select("tbody tr"), start=1):
        cells = tr.find_all("td")
        row = {"rank": rank, "n_cells": len(cells), "texts": [c.text() for c in cells]}
        if cells:
            a = cells[0].find("a")
            flag = cells[0].find("img", "flag")
            row["c0_link_text"] = None if a is None else a.text()
            row["c0_link_href"] = None if a is None else a.get("href", "")
            row["c0_flag"] = None if flag is None else flag.get("alt", "")
        if len(cells) > 1:
            a = cells[1].find("a")
            row["c1_text"] = cells[1].text()
            row["c1_link_text"] = None if a is None else a.text()
            row["c1_link_href"] = None if a is None else a.get("href", "")
        rows.append(row)
    return {"has_table": True, "rows": rows}


def profile_page(root: dom.Node) -> dict:
    """Structure facts of a leaderboard page: selects, filter elements, table shape, scripts, links."""
    items = []

    def add(section, ordinal, key, value):
        items.append({"section": section, "ordinal": ordinal, "key": key, "value": value})

    for i, sel in enumerate(root.find_all("select")):
        name = sel.get("name") or sel.get("id") or sel.get("class") or "?"
        for opt in sel.find_all("option"):
            add("select_option", i, name, f"{opt.get('value', '')}={opt.text()}")
    for i, el in enumerate(n for n in root.descendants() if "data-filter" in n.attrs):
        add("data_filter", i, el.tag, el.get("data-filter"))
    for i, el in enumerate(n for n in root.descendants() if any("filter" in c.lower() for c in n.classes)):
        add("filter_class", i, el.tag, " ".join(sorted(el.classes)))
    table = root.find("table")
    if table is not None:
        thead = table.find("thead")
        if thead is not None:
            heads = [th.text() for th in thead.descendants() if th.tag in ("th", "td")]
            add("table_headers", 0, " ".join(sorted(table.classes)), "|".join(heads))
        tbody = table.find("tbody")
        if tbody is not None:
            for i, tr in enumerate(tbody.find_all("tr")[:3]):
                cells = [td.text() for td in tr.descendants() if td.tag in ("td", "th")]
                add("first_rows", i, str(len(cells)), "|".join(cells))
    for i, div in enumerate(root.find_all("div")):
        classes = " ".join(sorted(div.classes)).lower()
        if any(k in classes for k in ("filter", "dropdown", "select", "picker")):
            add("filter_div", i, classes, div.text(" "))
    for i, script in enumerate(root.find_all("script")):
        body = "".join(c for c in script.children if isinstance(c, str))
        if any(k in body for k in ("filter", "event", "maps", "rankingFilter")):
            add("script", i, script.get("src", ""), body[:500].replace("\n", " "))
    links = []
    for pos, a in enumerate(n for n in root.descendants() if n.tag == "a" and "href" in n.attrs):
        href = a.get("href")
        if any(k in href for k in FILTER_LINK_KEYWORDS):
            links.append({"pos": pos, "href": href, "text": a.text()})
    return {"items": items, "links": links}


#: Pages whose parsed fields a task holds at a time.
PAGES_AT_ONCE = 64


def _runner(parse_fn, parsed: StructType, full: StructType, keep: list[str]):
    parsed_arrow = to_arrow_schema(parsed)
    full_arrow = to_arrow_schema(full)

    def run(batches):
        for batch in (b.slice(i, PAGES_AT_ONCE) for b in batches for i in range(0, b.num_rows, PAGES_AT_ONCE)):
            ids = batch.column("page_id").to_pylist()
            htmls = batch.column("html").to_pylist()
            out = []
            for pid, html in zip(ids, htmls):
                row = parse_fn(dom.parse(html)) if html is not None else {}
                row["page_id"] = pid
                out.append(row)
            got = pa.RecordBatch.from_pylist(out, schema=parsed_arrow)
            kept = [batch.column(k).cast(full_arrow.field(k).type) for k in keep]
            yield pa.RecordBatch.from_arrays(kept + list(got.columns), schema=full_arrow)

    return run


def _apply(pages: DataFrame, parse_fn, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Run one page parser over (page_id, html); columns in ``keep`` are carried through unchanged."""
    ship_package(pages.sparkSession)
    keep = [k for k in (keep or []) if k not in ("page_id", "html")]
    src = pages.select("page_id", "html", *keep)
    full = StructType([src.schema[k] for k in keep] + list(schema.fields))
    return src.mapInArrow(_runner(parse_fn, schema, full, keep), full)


def extract_results(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Results listing pages to (page_id, pagination, blocks, rows)."""
    return _apply(pages, results_page, RESULTS_FIELDS, keep)


def extract_match(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Match pages to header texts, lineups, map holders and per-player stat cells."""
    return _apply(pages, match_page, MATCH_FIELDS, keep)


def extract_board(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Leaderboard pages to ranked table rows with their cell texts, links and flags."""
    return _apply(pages, board_page, BOARD_FIELDS, keep)


def extract_profile(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Leaderboard pages to structure facts and filter links."""
    return _apply(pages, profile_page, PROFILE_FIELDS, keep)
