"""Pages rendered from known values, extracted again: the values must come back.

All page content below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import html

import pytest

from reelstat.operators import cleaning
from reelstat.plans import extract
from reelstat.schemas import CRAWL_PAGES
from reelstat.sources import pages

CHARTS = "https://charts.example.net"
FILMS = "https://films.example.net"
T0 = dt.datetime(2021, 2, 8, 12, 0, 0)


def weekend_page(week: int, rows: list[dict]) -> str:
    cells = []
    for r in rows:
        title = r["title"]
        if r.get("split"):
            first, rest = title.split(" ", 1)
            title_html = f"{html.escape(first)}<em>{html.escape(rest)}</em>"
        else:
            title_html = html.escape(title)
        values = [r["rank"], r["prev_rank"], None, r["gross"], r["change"], r["theaters"], r["theaters_change"],
                  "$10", r["cum_gross"], r["weeks"], r["distributor"]]
        tds = []
        for i, v in enumerate(values):
            if i == 2:
                tds.append(f'<td><a class="link" href="/release/{r["release_id"]}/?ref_=wk">{title_html}</a></td>')
            else:
                tds.append(f'<td class="chart-cell">{html.escape(v)}</td>')
        cells.append("<tr>" + "".join(tds) + "</tr>")
    header = "<tr>" + "".join(f"<th>{h}</th>" for h in ["Rank", "LW", "Release", "Gross", "%", "Th", "Ch", "Avg", "Total", "Wk", "Dist"]) + "</tr>"
    return (
        f'<html><body><h1 class="chart-heading">France Weekend {week}</h1>'
        f'<table class="chart">{header}{"".join(cells)}</table></body></html>'
    )


CHART_VALUES = [
    dict(release_id="rl0000000001", rank="1", prev_rank="-", title="Night & Day", gross="$1,234", change="-",
         theaters="1,200", theaters_change="-", cum_gross="$5,000", weeks="1", distributor="North"),
    dict(release_id="rl0000000002", rank="2", prev_rank="1", title="Deux Mondes", split=True, gross="€900",
         change="+12.5%", theaters="12", theaters_change="+3", cum_gross="€2,000", weeks="2", distributor="-"),
]


def _pages(spark, rows):
    return spark.createDataFrame(rows, CRAWL_PAGES)


def test_weekend_page_round_trip(spark):
    url = f"{CHARTS}/weekend/2021W05/?area=FR&page=1"
    body = weekend_page(5, CHART_VALUES)
    crawl = _pages(
        spark,
        [
            (1, url, T0 - dt.timedelta(days=1), 200, weekend_page(5, CHART_VALUES[:1])),
            (2, url, T0, 200, body),
            (3, url, T0 + dt.timedelta(days=1), 200, body[: len(body) // 2]),  # cut short: ignored
            (4, url, T0 + dt.timedelta(days=2), 503, ""),
        ],
    )
    got = {r.release_id: r for r in extract.extract_chart_rows(crawl).collect()}
    assert set(got) == {"rl0000000001", "rl0000000002"}
    one, two = got["rl0000000001"], got["rl0000000002"]
    assert (one.title, one.gross, one.theaters, one.distributor, one.week, one.year) == (
        "Night & Day", "$1,234", "1,200", "North", " 5", "2021",
    )
    assert two.title == "Deux Mondes" and two.gross == "€900" and two.cum_gross == "€2,000"
    assert (two.rank, two.prev_rank, two.gross_change_pct, two.weeks_out) == ("2", "1", "+12.5%", "2")
    assert one.fetched_at == T0 and one.source_url == url

    typed = cleaning.clean_chart_rows(extract.extract_chart_rows(crawl)).collect()
    by_id = {r.release_id: r for r in typed}
    assert by_id["rl0000000002"].gross == 1017 and by_id["rl0000000002"].distributor == "Inconnu"
    assert by_id["rl0000000001"].week_label == "5 - 2021"
    assert all(r.reject_reason is None for r in typed)


def test_refetch_queue_and_latest_fetch(spark):
    url = f"{CHARTS}/weekend/2021W05/?area=FR&page=1"
    good = weekend_page(5, CHART_VALUES)
    crawl = _pages(
        spark,
        [
            (1, url, T0, 200, good),
            (2, url, T0 + dt.timedelta(days=1), 503, ""),
            (3, f"{FILMS}/title/tt1/fullcredits", T0, 404, None),
        ],
    )
    latest = {r.url: (r.page_id, r.fetches, r.kind) for r in pages.latest_page_fetches(crawl).collect()}
    assert latest == {url: (1, 2, "weekend")}
    queue = {r.url: (r.kind, r.last_status, r.attempts, r.had_good) for r in pages.refetch_queue(crawl).collect()}
    assert queue == {url: ("weekend", 503, 2, True), f"{FILMS}/title/tt1/fullcredits": ("credits", 404, 1, False)}


def year_index_page(year: int, weeks: list[int]) -> str:
    cells = "".join(
        f'<tr><td class="chart-cell date-interval text-left"><a href="/weekend/{year}W{w:02d}/?area=FR&amp;ref_=yi">Jan</a>'
        f'<a href="/other">x</a></td><td class="chart-cell">{w}</td></tr>'
        for w in weeks
    )
    prev = f'<tr><td class="date-interval text-left"><a href="/weekend/{year - 1}W52/?area=FR">Dec</a></td></tr>'
    return f"<html><body><h1>France Weekend Box Office {year}</h1><table>{prev}{cells}<tr><td class=\"date-interval\"><a href=\"/weekend/{year}W40/\">no</a></td></tr></table></body></html>"


def test_year_index_links(spark):
    url = f"{CHARTS}/weekend/by-year/2021/?area=FR"
    crawl = _pages(spark, [(1, url, T0, 200, year_index_page(2021, [1, 2, 10]))])
    got = sorted((r.page_year, r.link_year, r.link_week, r.href) for r in extract.extract_weekend_links(crawl).collect())
    assert got == [
        (2021, 2020, 52, "/weekend/2020W52/?area=FR"),
        (2021, 2021, 1, "/weekend/2021W01/?area=FR&ref_=yi"),
        (2021, 2021, 2, "/weekend/2021W02/?area=FR&ref_=yi"),
        (2021, 2021, 10, "/weekend/2021W10/?area=FR&ref_=yi"),
    ]


RELEASE = (
    '<html><body><div class="box-inner"><a href="https://films.example.net/title/tt77/?ref_=bo">Film</a></div>'
    '<div class="summary-values">'
    '<div class="summary-item"><span>Genres</span><span>  Drama\n  Film Noir\n </span></div>'
    '<div class="summary-item"><span>Running Time</span><span>1 hr 5 min</span></div>'
    '<div class="summary-item"><span>Release Date</span><span>Mar 2, 2020</span></div>'
    '<div class="summary-item"><span>Earliest Release Date</span><span>Feb 1, 2020</span></div></div>'
    '<div class="performance"><div><span>Domestic</span><span class="money">€1,000</span></div>'
    '<div><span>International</span><span>–</span></div>'
    '<div><span>Worldwide</span><span>–</span></div></div></body></html>'
)
TITLE = (
    '<html><head><meta name="description" content="Short &amp; sweet"/>'
    '<script type="application/ld+json">{"@type": "Movie", "name": "Film"}</script></head><body>'
    '<h1>Film</h1><span class="rating-score">7.5</span>'
    '<div class="poster"><img src="https://img.example.net/p._V1_UX.jpg"/></div>'
    '<div class="cast-item"><a href="/name/nm1/?ref_=x"><img src="https://img.example.net/a._V1_.jpg"/>Ann One</a></div>'
    '<div class="cast-item"><a href="/name/nm2/?ref_=y">Bob Two</a></div>'
    '<li class="meta-item"><span>Country of origin</span><a>France</a></li>'
    '<li class="money-item"><span>Budget</span><span>$1,000,000 (estimated)</span></li></body></html>'
)
CREDITS = (
    '<html><body><h4 id="director">Directed by</h4><table><tr><td><a href="/name/nm9/?ref_=dr">Dee Rector</a></td></tr>'
    '<tr><td><a href="/name/nm8/">Second Director</a></td></tr></table>'
    '<table class="cast-list">'
    '<tr><td class="photo"><img loadlate="https://img.example.net/a._V1_UY.jpg"/></td>'
    '<td><a href="/name/nm1/?ref_=c"> Ann One\n</a></td><td class="character"><a>Hero</a></td></tr>'
    '<tr><td colspan="4" class="spacer"></td></tr>'
    '<tr><td class="photo"></td><td><a href="/name/nm2/?ref_=c">Bob Two</a></td><td class="character"></td></tr>'
    "</table></body></html>"
)


def test_release_details_assembled_from_three_pages(spark):
    crawl = _pages(
        spark,
        [
            (1, f"{CHARTS}/release/rl5/weekend/", T0, 200, RELEASE),
            (2, f"{FILMS}/title/tt77/?ref_=nv_sr_0", T0 + dt.timedelta(seconds=5), 200, TITLE),
            (3, f"{FILMS}/title/tt77/fullcredits", T0 + dt.timedelta(seconds=9), 200, CREDITS),
            (4, f"{CHARTS}/release/rl6/weekend/", T0, 200, RELEASE.replace("tt77", "tt78")),
        ],
    )
    summary = {r.release_id: r for r in extract.extract_release_summary(crawl).collect()}
    assert set(summary) == {"rl5", "rl6"}
    s = summary["rl5"]
    assert (s.title_id, s.genres, s.runtime_min, s.release_date, s.domestic_total, s.world_total) == (
        "tt77", "  Drama\n  Film Noir\n ", "1 hr 5 min", "Feb 1, 2020", "€1,000", None,
    )
    facts = extract.extract_title_facts(crawl).first()
    assert (facts.title_id, facts.title, facts.rating, facts.country, facts.budget_text) == (
        "tt77", "Film", "7.5", "France", "$1,000,000 (estimated)",
    )
    assert extract.extract_synopsis(crawl).first().synopsis == "Short & sweet"
    cast = extract.extract_main_cast(crawl).first().main_cast
    assert [(c.person_id, c.name, c.image_url) for c in cast] == [
        ("nm1", "Ann One", "https://img.example.net/a._V1_.jpg"), ("nm2", "Bob Two", None),
    ]
    credits = extract.extract_credits(crawl).first()
    assert (credits.director.person_id, credits.director.name) == ("nm9", "Dee Rector")
    assert [tuple(c) for c in credits.full_cast] == [
        ("nm1", " Ann One\n", "Hero", "https://img.example.net/a._V1_UY.jpg"),
        (None, None, None, None),
        ("nm2", "Bob Two", None, None),
    ]

    assembled = extract.assemble_release_details(crawl).collect()
    assert [r.release_id for r in assembled] == ["rl5"]
    record = assembled[0]
    assert record.fetched_at == T0 + dt.timedelta(seconds=9)
    typed = cleaning.clean_release_details(extract.assemble_release_details(crawl)).first()
    assert typed.runtime_min == 65 and typed.release_date == dt.date(2020, 2, 1)
    assert typed.genres == ["Drama", "FilmNoir"] and typed.domestic_total == 1130 and typed.world_total is None
    assert [c.name for c in typed.full_cast] == ["Ann One", "Bob Two"]
    assert typed.poster_url == "https://img.example.net/p._V1.png"


@pytest.mark.parametrize(
    "ld,meta,expected",
    [
        ('{"description": "From LD"}', '<meta name="description" content="From meta"/>', "From LD"),
        ('{"name": "x"}', '<meta name="description" content=""/>', ""),
        ('{"name": "x"}', "", None),
    ],
)
def test_synopsis_sources(spark, ld, meta, expected):
    body = f'<html><head>{meta}<script type="application/ld+json">{ld}</script></head><body><h1>T</h1></body></html>'
    crawl = _pages(spark, [(1, f"{FILMS}/title/tt5/", T0, 200, body)])
    assert extract.extract_synopsis(crawl).first().synopsis == expected
