"""Per-page extractors, run by ``mapInArrow`` over batches of usable pages.

Each ``*_batches`` function takes an iterator of Arrow record batches with columns
``url, fetched_at, fetched_on, html`` and the page layouts, and yields batches in its output schema. Pages are independent,
so the work spreads over every partition; Spark selects the pages and does every join and
aggregate around these functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

from reelstat.sources import pages
from reelstat.sources.html_tree import Node, parse, segment
from reelstat.sources.layouts import Layout, Page

WEEK_LINK = re.compile(r"/weekend/(\d{4})W(\d{2})")
URL_YEAR = re.compile(r"(\d{4})W")
CURRENCY_SIGNS = ("$", "€")

WEEKEND_LINK_SCHEMA = "page_url string, page_year int, link_year int, link_week int, href string"
CHART_ROW_FIELDS = [
    "rank", "prev_rank", "title", "gross", "gross_change_pct", "theaters", "theaters_change", "_average",
    "cum_gross", "weeks_out", "distributor",
]
RAW_CHART_SCHEMA = (
    "release_id string, year string, week string, rank string, prev_rank string, title string, gross string, "
    "gross_change_pct string, theaters string, theaters_change string, cum_gross string, weeks_out string, "
    "distributor string, source_url string, fetched_at timestamp"
)
RELEASE_SUMMARY_SCHEMA = (
    "release_id string, title_id string, genres string, runtime_min string, release_date string, "
    "domestic_total string, world_total string, fetched_at timestamp"
)
TITLE_PAGE_SCHEMA = (
    "title_id string, title string, rating string, poster_url string, country string, budget_text string, "
    "ld_json string, meta_description string, has_meta_description boolean, "
    "main_cast array<struct<person_id: string, name: string, image_url: string>>, fetched_at timestamp"
)
CREDITS_SCHEMA = (
    "title_id string, director struct<person_id: string, name: string>, "
    "full_cast array<struct<person_id: string, name: string, role: string, image_url: string>>, "
    "fetched_at timestamp"
)

# Labels of the release page's summary items, and the column each fills.
SUMMARY_LABELS = {
    "Genres": "genres",
    "Running Time": "runtime_min",
    "Release Date": "release_date",
    "Earliest Release Date": "release_date",
}


def _rows(batches: Iterator[pa.RecordBatch], kind: str, layouts: tuple[Layout, ...]):
    for batch in batches:
        cols = batch.to_pydict()
        for url, fetched_at, day, html in zip(cols["url"], cols["fetched_at"], cols["fetched_on"], cols["html"]):
            yield url, fetched_at, Page(parse(html or ""), kind, day, layouts)


def _emit(records: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(records, schema=schema)


def _batched(records_iter, schema: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    buffer: list[dict] = []
    for record in records_iter:
        buffer.append(record)
        if len(buffer) >= size:
            yield _emit(buffer, schema)
            buffer = []
    if buffer:
        yield _emit(buffer, schema)


def _first_h1_text(doc: Node) -> str | None:
    h1 = doc.find("h1")
    return None if h1 is None else h1.text()


def weekend_links(page: Page, url: str):
    heading = _first_h1_text(page.doc)
    words = heading.split() if heading else []
    page_year = int(words[-1]) if words and words[-1].isdigit() else None
    for cell in page.all("week_cell"):
        link = cell.find("a")
        if cell.tag not in ("td", "th") or link is None:
            continue
        href = link.attrs.get("href")
        m = WEEK_LINK.search(href or "")
        yield {
            "page_url": url,
            "page_year": page_year,
            "link_year": int(m.group(1)) if m else None,
            "link_week": int(m.group(2)) if m else None,
            "href": href,
        }


def chart_rows(page: Page, url: str, fetched_at):
    table = page.doc.find("table")
    if table is None:
        return
    heading = _first_h1_text(page.doc)
    week = heading[-2:] if heading is not None else None
    m = URL_YEAR.search(url or "")
    year = m.group(1) if m else None
    rows = [el for el in table.elements() if el.tag == "tr"]
    for tr in rows[1:]:
        nodes = [t for t in tr.text_nodes() if t != ""]
        if len(nodes) > 3 and not nodes[3].startswith(CURRENCY_SIGNS):
            nodes = nodes[:2] + [nodes[2] + " " + nodes[3]] + nodes[4:]
        values = dict(zip(CHART_ROW_FIELDS, nodes))
        link = tr.find("a")
        record = {f: values.get(f) for f in CHART_ROW_FIELDS if not f.startswith("_")}
        record.update(
            release_id=segment(link.attrs.get("href") if link else None, 2),
            year=year,
            week=week,
            source_url=url,
            fetched_at=fetched_at,
        )
        yield record


def release_summary(page: Page, url: str, fetched_at) -> dict:
    doc = page.doc
    box = next((el for el in doc.elements() if any(c.startswith("box") for c in el.classes())), None)
    link = box.find("a") if box is not None else None
    record = {
        "release_id": segment(url, 4),
        "title_id": segment(link.attrs.get("href") if link else None, 4),
        "genres": None,
        "runtime_min": None,
        "release_date": None,
        "domestic_total": None,
        "world_total": None,
        "fetched_at": fetched_at,
    }
    for item in page.all("labelled_value"):
        spans = list(item.find_all("span"))
        if len(spans) >= 2:
            column = SUMMARY_LABELS.get(spans[0].text().strip())
            if column:
                record[column] = spans[1].text()
    takings = {id(el) for el in page.all("takings")}
    for block in doc.elements():
        spans = [c for c in block.children if isinstance(c, Node) and c.tag == "span"]
        if not spans:
            continue
        label = spans[0].text().strip()
        money = next((s for s in spans if id(s) in takings), None)
        if label == "Domestic":
            record["domestic_total"] = money.text() if money is not None else None
        elif label == "Worldwide":
            record["world_total"] = money.text() if money is not None else None
    return record


def title_page(page: Page, url: str, fetched_at) -> dict:
    doc = page.doc
    poster_block = page.first("poster")
    poster = poster_block.find("img") if poster_block is not None else None
    country = None
    for item in page.all("fact"):
        texts = item.text_nodes()
        if texts and texts[0].strip() == "Country of origin":
            country = texts[1] if len(texts) > 1 else None
            break
    money_item = page.first("budget")
    money_texts = money_item.text_nodes() if money_item is not None else []
    ld = next((s for s in doc.find_all("script") if s.attrs.get("type") == "application/ld+json"), None)
    meta = doc.find("meta", name="description")
    cast = []
    for item in page.all("actor"):
        link = item.find("a")
        img = item.find("img")
        cast.append(
            {
                "person_id": segment(link.attrs.get("href") if link else None, 2, drop_query=True),
                "name": link.text() if link is not None else None,
                "image_url": img.attrs.get("src") if img is not None else None,
            }
        )
    return {
        "title_id": segment(url, 4),
        "title": _first_h1_text(doc),
        "rating": page.value("rating"),
        "poster_url": poster.attrs.get("src") if poster is not None else None,
        "country": country,
        "budget_text": money_texts[1] if len(money_texts) >= 2 else None,
        "ld_json": ld.text() if ld is not None else None,
        "meta_description": meta.attrs.get("content") if meta is not None else None,
        "has_meta_description": meta is not None,
        "main_cast": cast,
        "fetched_at": fetched_at,
    }


def _person(link: Node | None) -> dict:
    return {
        "person_id": segment(link.attrs.get("href") if link else None, 2, drop_query=True),
        "name": link.text() if link is not None else None,
    }


def credits_page(page: Page, url: str, fetched_at) -> dict:
    director = None
    anchor = page.doc.find(id="director")
    if anchor is not None:
        table = next((el for el in anchor.following_elements() if el.tag == "table"), None)
        link = table.find("a") if table is not None else None
        if link is not None:
            director = _person(link)
    cast = []
    cast_table = page.first("cast")
    if cast_table is not None:
        for tr in cast_table.find_all("tr"):
            character = page.first("character", tr)
            role_link = character.find("a") if character is not None else None
            img = tr.find("img")
            entry = _person(tr.find("a"))
            entry["role"] = role_link.text() if role_link is not None else None
            entry["image_url"] = img.attrs.get("loadlate") if img is not None else None
            cast.append(entry)
    return {"title_id": segment(url, 4), "director": director, "full_cast": cast, "fetched_at": fetched_at}


def weekend_link_batches(batches, schema: pa.Schema, layouts: tuple[Layout, ...]):
    found = _rows(batches, pages.YEAR_INDEX, layouts)
    yield from _batched((r for url, _, page in found for r in weekend_links(page, url)), schema)


def chart_row_batches(batches, schema: pa.Schema, layouts: tuple[Layout, ...]):
    found = _rows(batches, pages.WEEKEND, layouts)
    yield from _batched((r for url, ts, page in found for r in chart_rows(page, url, ts)), schema)


def release_summary_batches(batches, schema: pa.Schema, layouts: tuple[Layout, ...]):
    found = _rows(batches, pages.RELEASE, layouts)
    yield from _batched((release_summary(page, url, ts) | {"page_url": url} for url, ts, page in found), schema)


def title_page_batches(batches, schema: pa.Schema, layouts: tuple[Layout, ...]):
    found = _rows(batches, pages.TITLE, layouts)
    yield from _batched((title_page(page, url, ts) | {"page_url": url} for url, ts, page in found), schema)


def credits_batches(batches, schema: pa.Schema, layouts: tuple[Layout, ...]):
    found = _rows(batches, pages.CREDITS, layouts)
    yield from _batched((credits_page(page, url, ts) | {"page_url": url} for url, ts, page in found), schema)


def field_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema, layouts: tuple[Layout, ...]):
    """Everything that the selectors find on pages of any kind (a further column ``kind``)."""
    for batch in batches:
        for kind in set(batch.column("kind").to_pylist()):
            own = batch.filter(pa.array([k == kind for k in batch.column("kind").to_pylist()]))
            found = ((url, *value) for url, _, page in _rows([own], kind, layouts) for value in page.values())
            yield from _batched((dict(zip(schema.names, row)) for row in found), schema)
