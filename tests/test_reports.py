"""Test job outputs and reports on a small hand-written dataset.

All pages, files and API responses here, including the malformed and forged ones, are synthetic.
"""

import json
from datetime import date

import pytest

from pitchwork.jobs import audits, landing, pages
from pitchwork.streaming import files
from tests.support import assert_same_rows, at, append_raw_rows, records

NOW, DAY = at("2025-01-01"), date(2024, 9, 1)
SEASON = "2024-2025"
KEYS = "Player,Nation,Pos,Squad,Age"
NON_STANDARD_TABLE_IDS = [
    f"stats_{kind}" for kind in ("shooting", "gca", "possession", "passing", "defense")
]
NEW_FIELDS = {"load": 77} | {f"field_{number}": number for number in range(1_002)}


def table(attributes, *rows):
    head, *body = (
        "<tr>" + "".join(f"<td>{c}</td>" for c in row.split(",")) for row in rows
    )
    return f"<table {attributes}><thead>{head}</thead>{''.join(body)}</table>"


STANDARD_STATS_HTML = table(
    "id=stats_standard", f"Rk,{KEYS},Load,Gls,Gls", "1,Ann,,FW,Reds,25,77,2,0.5"
)
WIDE_COLSPAN_ROW_HTML = "<tr><td colspan=1500>wide</td><td>after</td></table>"
SCHEDULE_HTML = table(
    "id=sched_all class=stats_table",
    "Wk,Date,Home,xG,Score,xG,Away,Load",
    *(f"1,{DAY},Reds,1,1-0,1,{away},77" for away in ("Blues", "Greens", "Whites")),
)
MATCH_LOG_HTML = table(
    "class=stats_table", "Date,Comp,Opponent,Result,GF,GA", f"{DAY},Cup,Greens,W,1,0"
)
LANDED_FILES = {
    f"raw/1/{SEASON}/standard_stats_{SEASON}.csv": f"{KEYS},Load\nAnn,,FW,Reds,25,77\n",
    f"raw/1/{SEASON}/_extra.csv": f"{KEYS},Sh\nAnn,,FW,Reds,25,3\n",
    f"raw/1/{SEASON}/empty.csv": "",
    f"raw/1/h2h/Reds_{SEASON}_h2h.csv": f"Date,Opponent\n{DAY},Blues\n1/9/2024,Blues\n",
    f"raw/1/h2h/Blues_{SEASON}_h2h.csv": 'Date,Opponent\n"open',
    "raw/1/h2h/.notes.txt": "Date,Opponent\n2024-01-01,Nobody\n",
    f"legacy/1/{SEASON}/stats_standard.csv": "Player,Work_Load\nAnn,77\n",
    f"legacy/1/{SEASON}/stats_gca.csv": "Name\nAnn\n",
}
EMPTY = (f"raw/1/{SEASON}/empty.csv", "no header")
BROKEN = (list(LANDED_FILES)[4], "unclosed quote")
API_SNAPSHOT = {
    "elements": [
        {"id": player_id, "first_name": first_name, "second_name": second_name}
        for player_id, (first_name, second_name) in enumerate(
            [("Ann", "Lee"), ("Bo", "Ray"), ("Cy", "Fox")]
        )
    ]
}
RAW_TABLE_ROWS = {
    "table_pages": [
        (
            1,
            1,
            "stats",
            SEASON,
            None,
            NOW,
            f"<div id=div_stats_standard>{STANDARD_STATS_HTML}</div>",
        ),
        (
            2,
            2,
            "stats",
            "2023",
            None,
            NOW,
            STANDARD_STATS_HTML.replace("</table>", WIDE_COLSPAN_ROW_HTML),
        ),
        (3, 1, "schedule", SEASON, None, NOW, SCHEDULE_HTML),
        (4, 1, "schedule", SEASON, None, NOW, None),
        (5, 1, "schedule", SEASON, None, NOW, table("class=stats_table", "Date")),
        (6, 1, "match_log", SEASON, "Greens", NOW, "<p>blocked</p>"),
        (7, 1, "match_log", SEASON, "Whites", NOW, MATCH_LOG_HTML),
        (8, 1, "match_log", SEASON, "Blues", NOW, MATCH_LOG_HTML),
    ],
    "landed_files": [(path, NOW, content) for path, content in LANDED_FILES.items()],
    "match_logs": [("h2h/notes.csv", 1, "soon", "Cup", "Blues", "W", "1", "0", NOW)],
    "api_snapshots": [
        (1, 1, NOW, 200, json.dumps(API_SNAPSHOT)),
        (2, 1, NOW, 429, None),
    ],
    "api_histories": [
        (1, 1, NOW, 200, json.dumps({"history": [{"fixture": 1, **NEW_FIELDS}]})),
        (2, 1, NOW, 200, '{"history":[{"fixture":9}]}],"whole":true} junk'),
        (3, 1, NOW, 200, '{}],"values":[{},{"history":[{"fixture":9}]}'),
        (4, 2, NOW, 500, None),
    ],
    "fixture_rows": [
        (number, 1, SEASON, NOW, "1", str(DAY), "Reds", None, "1-0", None, away)
        for number, away in enumerate(["Blues", "Greens", "Whites"])
    ],
    "search_pages": [
        (
            1,
            "scores",
            "Ann Lee",
            NOW,
            "<div><div>Players</div><a href=/player/1>Ann Lee</a></div>",
        ),
        (2, "scores", "Bo Ray", NOW, "<a href=/player/2>Bo Rey</a>"),
        (3, "facts", "Ann Lee", NOW, "<a href=/teams/1>Reds</a>"),
        (4, "scores", "Reds Blues", NOW, "<a href=/football/1>Reds - Blues</a>"),
        (5, "scores", "Reds Greens", NOW, "<a href=/football/1>Reds - Blues</a>"),
        (
            6,
            "scores",
            f"Reds vs Blues {DAY}",
            NOW,
            f"<p class=search-result><a href=/m>{DAY}</a>",
        ),
        (
            7,
            "scores",
            f"Reds vs Greens {DAY}",
            NOW,
            f"<p class=search-result>{DAY}</p>",
        ),
    ],
    "match_pages": [
        (
            number,
            "Reds",
            away,
            DAY,
            NOW,
            "<p class=player-row><circle cx=1 cy=2 r=3 /></p>",
        )
        for number, away in enumerate(["Blues", "Greens"])
    ],
    "saved_files": [],
}

NO_TABLE = "table not found"
NO_DIV = "div not found"
NO_PAGE = "no search page"
NO_LINK = "no matching link"
MISSING_TABLE_ERRORS = [
    (page_id, table_id, NO_TABLE)
    for page_id in (1, 2)
    for table_id in NON_STANDARD_TABLE_IDS
]
BAD_FETCHES = [(2, "malformed"), (3, "malformed"), (4, "failed")]


def build_missing_div_errors(table_ids):
    return [
        (2, "stats_standard", NO_DIV),
        *((page_id, table_id, NO_DIV) for page_id in (1, 2) for table_id in table_ids),
    ]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand_written")
    return [
        append_raw_rows(folder, name, rows) for name, rows in RAW_TABLE_ROWS.items()
    ][0]


@pytest.fixture(scope="module")
def real_folder(tmp_path_factory):
    """Write the `landed_files` rows as files on disk, alongside the `table_pages` raw table."""
    folder = tmp_path_factory.mktemp("real")
    for path, content in LANDED_FILES.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(content)
    return append_raw_rows(folder, "table_pages", RAW_TABLE_ROWS["table_pages"])


def test_consolidates_a_standalone_log_folder(spark, real_folder):
    master_df = landing.log_folders_consolidate(spark, f"{real_folder}/raw/1/h2h")
    assert_same_rows(master_df.select("team", "source"), [("Reds", "file")])


def test_header_validation_covers_every_file_on_disk(spark, tables, real_folder):
    assert_same_rows(
        *(audits.csv_header_gate(spark, folder) for folder in (real_folder, tables))
    )
