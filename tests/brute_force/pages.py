"""Reference implementations of the HTML extraction jobs, using a DOM tree for each page."""

import re
from itertools import chain
from types import SimpleNamespace

from tests.brute_force.tree import parse
from tests.brute_force.values import get_cell, day, first, get_latest_pages, number
from tests.support import read_raw_rows

KINDS = ("standard", "shooting", "passing", "gca", "defense", "possession")
KEY_COLUMNS = ("Player", "Nation", "Pos", "Squad", "Age")
SCHEDULE_HEADERS = ("Wk", "Date", "Home", "Score", "Away")
STATS_BY_KIND = {
    "standard": (
        "Starts",
        "Min",
        "90s",
        "Gls",
        "Ast",
        "CrdY",
        "CrdR",
        "xG",
        "npxG",
        "xAG",
    ),
    "shooting": ("Sh",),
    "passing": ("Cmp", "Att"),
    "gca": ("SCA", "GCA"),
    "defense": ("Tkl",),
    "possession": ("Touches",),
}


def read(table):
    rows = []
    for row in table.find("tr") if table else []:
        cells = [node for node in row.find() if node.tag in ("th", "td")]
        values = [
            node.text
            for node in cells
            for _ in range(int(node.attrs.get("colspan", 1)))
        ]
        rows.append((row.around("thead") is not None, values))
    head = [values for in_header, values in rows if in_header]
    body = [values for in_header, values in rows if not in_header]
    return SimpleNamespace(
        rows=rows, head=head, names=head[-1] if head else [], body=body
    )


def read_pages(folder, page_type):
    return [
        page
        for page in read_raw_rows(folder, "table_pages")
        if page.page_type == page_type
    ]


def find_table(places, kind):
    return first(
        t for root in places for t in root.find("table", attrs={"id": f"stats_{kind}"})
    )


def extract_tables(page):
    document = parse(page.html)
    roots = [document, *map(parse, document.comments)]
    return {kind: read(find_table(roots, kind)) for kind in KINDS}


def iter_containers(folder, kinds):
    for page in read_pages(folder, "stats"):
        document = parse(page.html)
        for kind in kinds:
            if div := first(document.find("div", attrs={"id": f"div_stats_{kind}"})):
                yield page, kind, [*map(parse, div.comments[:1]), div]


def html_table_cells(folder):
    for page in read_pages(folder, "stats"):
        for kind, table in extract_tables(page).items():
            for row_no, (in_header, values) in enumerate(table.rows, 1):
                for col_no, value in enumerate(values, 1):
                    yield page.page_id, f"stats_{kind}", row_no, col_no, in_header, value


def iter_populated_cells(page, kind, names, rows):
    for row_no, values in enumerate(rows, 1):
        for col_no, (name, value) in enumerate(zip(names, values), 1):
            if name and value:
                yield page.page_id, page.season, f"stats_{kind}", row_no, col_no, name, value


def stat_pages_extract(folder):
    for page, kind, roots in iter_containers(folder, KINDS):
        table = read(find_table(roots, kind))
        data_rows = [
            row
            for row in table.body
            if number(get_cell(table.names, row, "Rk")) is not None
        ]
        yield from iter_populated_cells(
            page, kind, [name != "Rk" and name for name in table.names], data_rows
        )


def stat_pages_extract_joined_headers(folder):
    for page, kind, roots in iter_containers(
        folder, ("standard", "shooting", "gca", "possession")
    ):
        table = read(find_table(roots[:1], kind))
        names = table.names
        if len(table.head) == 2:
            top_header = dict(enumerate(table.head[0]))
            names = [
                name
                and f"{top_header.get(index) or f'Unnamed: {index}_level_0'}_{name}"
                for index, name in enumerate(names)
            ]
        candidates = [name for name in names if name and "Player" in name]
        player_column = (
            "Player_Player" if "Player_Player" in names else first(candidates)
        )
        data_rows = [
            row
            for row in table.body
            if not player_column
            or "Player" not in (get_cell(names, row, player_column) or "Player")
        ]
        yield from iter_populated_cells(page, kind, names, data_rows)


def stat_pages_harvest(folder):
    for page in read_pages(folder, "stats"):
        tables = extract_tables(page)
        keyed_rows = {
            kind: [
                ([get_cell(table.names, row, name) for name in KEY_COLUMNS], row)
                for row in table.body
                if not re.search("rk|player", (first(row) or "").lower())
            ]
            for kind, table in tables.items()
        }
        for row_no, (key, standard_row) in enumerate(keyed_rows["standard"], 1):
            seen_columns = set()
            for kind, table in tables.items():
                row = (
                    standard_row
                    if kind == "standard"
                    else first(r for k, r in keyed_rows[kind] if k == key)
                )
                for name in set(table.names) - {None, "Rk", *KEY_COLUMNS}:
                    value = number(get_cell(table.names, row or [], name))
                    if value is not None:
                        column = f"{name}_{kind}" if name in seen_columns else name
                        yield page.page_id, page.season, row_no, key[0], key[
                            3
                        ], column, value
                seen_columns |= set(table.names)


def stat_pages_master(folder):
    latest_tables = {}
    for page in sorted(
        read_pages(folder, "stats"), key=lambda page: (page.fetched_at, page.page_id)
    ):
        for kind, table in extract_tables(page).items():
            if table.rows:
                latest_tables[page.league_id, page.season, KINDS.index(kind)] = table
    rows = [
        (season, KINDS[kind_no], table.names, row)
        for (_, season, kind_no), table in sorted(latest_tables.items())
        for row in table.body
    ]
    players = {}
    for row_id, (season, kind, names, row) in enumerate(rows, 1):
        if number(get_cell(names, row, "Rk")) is not None:
            key = season, *(get_cell(names, row, name) for name in KEY_COLUMNS)
            stats = [number(get_cell(names, row, name)) for name in STATS_BY_KIND[kind]]
            players.setdefault(key, {"id": row_id}).setdefault(kind, stats)
    for key, player in players.items():
        stats = (
            player.get(kind, [None] * len(names))
            for kind, names in STATS_BY_KIND.items()
        )
        yield player["id"], *key, *chain(*stats)


def with_table(pages, **selector):
    for page in pages:
        page.table = read(first(parse(page.html).find("table", **selector)))
    return pages


def schedule_pages_extract(folder):
    valid_pages = [
        page
        for page in with_table(read_pages(folder, "schedule"), word="stats_table")
        if set(SCHEDULE_HEADERS) <= set(page.table.names)
        and page.table.names.count("xG") >= 2
    ]
    for key, page in get_latest_pages(
        valid_pages, lambda page: (page.league_id, page.season)
    ).items():
        names = page.table.names
        for row_no, row in enumerate(page.table.body, 1):
            week, date, home, score, away = (
                get_cell(names, row, name) for name in SCHEDULE_HEADERS
            )
            goals = [*re.split("[-–]", score or ""), None][:2]
            expected_goals = [
                *(value for name, value in zip(names, row) if name == "xG"),
                None,
                None,
            ][:2]
            if number(week) is not None:
                stats = map(number, goals + expected_goals)
                yield page.page_id, row_no, *key, int(number(week)), day(
                    date
                ), home, away, *stats


def get_dated_rows(table):
    return [
        row
        for row in table.body
        if get_cell(table.names, row, "Date") not in (None, "Date")
    ]


def schedule_pages_harvest(folder):
    pages = with_table(read_pages(folder, "schedule"), attrs={"id": "sched_all"})
    valid_pages = [page for page in pages if "Date" in page.table.names]
    for key, page in get_latest_pages(
        valid_pages, lambda page: (page.league_id, page.season)
    ).items():
        for row_no, row in enumerate(get_dated_rows(page.table), 1):
            values = (
                get_cell(page.table.names, row, name) for name in SCHEDULE_HEADERS
            )
            yield page.page_id, row_no, *key, *values


def match_log_pages_extract(folder):
    required_columns = ("Date", "Comp", "Opponent", "Result", "GF", "GA")
    saved_files = {
        file.file_name
        for file in read_raw_rows(folder, "saved_files")
        if file.folder == "h2h"
    }
    pages = with_table(read_pages(folder, "match_log"), word="stats_table")
    valid_pages = [
        p
        for p in pages
        if p.team is not None and set(required_columns) <= set(p.table.names)
    ]
    logs = get_latest_pages(
        valid_pages, lambda page: f"{page.team.replace(' ', '_')}_{page.season}_h2h.csv"
    )
    for file_name in logs.keys() - saved_files:
        table = logs[file_name].table
        data_rows = [
            row
            for row in get_dated_rows(table)
            if get_cell(table.names, row, "Opponent")
        ]
        for line_no, row in enumerate(data_rows, 1):
            values = (get_cell(table.names, row, name) for name in required_columns)
            yield file_name, line_no, logs[file_name].page_id, *values


def page_comments(folder):
    for page in read_raw_rows(folder, "table_pages"):
        for comment_no, comment in enumerate(parse(page.html).comments, 1):
            table_ids = [
                table.attrs.get("id") for table in parse(comment).find("table")
            ]
            yield page.page_id, comment_no, len(comment), len(table_ids), first(
                table_ids
            )


def page_links(folder):
    for page in read_raw_rows(folder, "search_pages"):
        for link_no, link in enumerate(parse(page.html).links, 1):
            yield page.page_id, link_no, *link


def match_formations(folder):
    for page in read_raw_rows(folder, "match_pages"):
        if page.html is not None:
            formations = [
                div.text for div in parse(page.html).find("div", "formation-text")
            ]
            yield page.page_id, page.match_date, page.home, page.away, *[
                *formations,
                "N/A",
                "N/A",
            ][:2]


def extract_text_by_class(element, word):
    return first(node.text for node in element.find(word=word)) if element else None


def iter_player_blocks(folder):
    pages = read_raw_rows(folder, "match_pages")
    for page in pages:
        page.document = parse(page.html)
    valid_pages = [page for page in pages if page.document.find(word="player-row")]
    for page in get_latest_pages(
        valid_pages, lambda page: (page.match_date, page.home, page.away)
    ).values():
        for player_no, block in enumerate(page.document.find(word="player-row"), 1):
            yield page, player_no, block


def match_pages_harvest(folder):
    formations = []
    for page, player_no, block in iter_player_blocks(folder):
        if player_no == 1:
            formations = [
                extract_text_by_class(page.document, f"{side}-formation")
                for side in ("home", "away")
            ]
        tab_values = (
            extract_text_by_class(
                first(block.find(attrs={"data-tab": tab})), "xg-value"
            )
            for tab in ("Attacking", "Defending", "Passing")
        )
        match_key = page.match_date, page.home, page.away
        yield page.page_id, player_no, *match_key, extract_text_by_class(
            block, "player-name"
        ), *formations, *tab_values


def player_heatmap_centres(folder):
    for page, player_no, block in iter_player_blocks(folder):
        circles = [
            [number(circle.attrs.get(name)) for name in ("cx", "cy", "r")]
            for circle in block.find("circle")
        ]
        points = [point for point in circles if None not in point and point[2] > 0]
        total_weight = sum(radius for _, _, radius in points)
        centroid = (
            sum(p[axis] * p[2] for p in points) / total_weight if points else None
            for axis in (0, 1)
        )
        yield page.page_id, player_no, extract_text_by_class(block, "player-name"), len(
            points
        ), *centroid
