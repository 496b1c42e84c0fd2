"""Build a dirty copy of the sample tables with nulls, duplicates and edge cases.

All added rows, malformed files and unusual markup are synthetic test data.
"""

import json
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from pitchwork.sources.raw import SCHEMAS
from tests.support import at

NON_NULLABLE_COLUMNS = {
    "api_histories": {"fetch_id", "player_id", "fetched_at"},
    "api_snapshots": {"fetch_id", "league_id", "fetched_at"},
    "fixture_rows": {"row_id", "league_id", "season", "scraped_at"},
    "landed_files": {"path", "modified_at", "content"},
    "match_logs": {"path", "line_no", "landed_at"},
    "match_pages": {"page_id", "home", "away", "match_date", "fetched_at"},
    "player_matches": {"player_id", "season", "match_date", "landed_at"},
    "saved_files": {"file_name", "folder", "written_at"},
    "search_pages": {"page_id", "site", "search_text", "fetched_at"},
    "season_stats": {"row_id", "league_id", "season", "kind"},
    "squads": {"entry_id", "league_id", "team", "squad_id", "slug"},
    "table_pages": {"page_id", "league_id", "page_type", "season", "fetched_at"},
}
TABLES_ALLOWING_DUPLICATES = {"match_logs", "player_matches", "saved_files"}

SEASON = "2025-2026"
LEAGUE_ID = 9_000_001
NOW = at("2026-01-05T23:30:00")

STATS_PAGE = """
<script>document.write("<table id='stats_standard'><!-- <div id=div_stats_gca>")</script>
<p title="<table id='stats_standard'> a > b"></p>
<DIV data-id=div_stats_gca ID = div_stats_standard><div><div></div></div><!-- loaded -->
<TABLE Id='stats_standard'><THEAD><tr><th colspan=3></th><th COLSPAN='2'>Per&nbsp;90</th></tr>
<tr><th>Rk</th><th>Player</th><th>Squad</th>
<th data-tip="<b>goals</b>">Gls</th><th></th><th>Gls</th></tr>
</THEAD><tr><th>1</th><td>Luka <b>Peri&cacute;</b>\n &amp;amp; &#x1F600;</td>
<td>1 < 2</td><td>1,200</td>
<td>7</td><td>8</td><td>9</td></tr><tr><td>2</td><td>Gary Player</td></tr><tr></tr>
<tr><td>2</td><td>Gary Player</td></tr>
<tfoot><tr><td colspan="3"></td><td>5</td></tr></tfoot></TABLE></DIV>
<div id="div_stats_shooting"><!-- <div><table id=stats_shooting>
<thead><tr><th>Rk</th><th>Player</th>
<th>Gls</th></tr></thead><tr><td>1</td><td>Gary Player</td><td>3</td></tr>
<tr><td>2</td><td>Gary Player</td><td>4</td></tr></table></div> --></div>
<div id="div_stats_gca"><table id="stats_gca"><thead><tr><th>Name</th></tr></thead>
<tr><td>No one</td></tr></table></div><div id="div_stats_possession"></div>
<table id="stats_possession"><tr><td>1</td></tr></table>
"""

SEARCH_PAGE = """
<a name=top>Top</a><!-- <a href="/player/0">Émile d'Or</a> -->
<A HREF=/player/1?a=1&amp;b=2>émile D'OR</A>
<abbr href="/player/2">Émile d'Or</abbr><a data-href="/player/3">Émile d'Or</a><a href=""></a>
<div><div><b>Players</b></div><a href='/player/4'>d'Or</a></div>
<div><div><div>Teams</div></div><h2><div> Players </div></h2><div><a href="/Player/5">d'Or</a>
<a title='a > b' href = "/player/6">E. D&apos;Or</a></div></div>
"""

RESULTS_PAGE = """
<li class="search-results"><a href="/0">2026-01-09</a></li>
<ul class='x search-result'><li class=search-result><a href="/1">Reds</a> 2025-01-09</li>
<li class=search-result><a href="/2">Reds</a> 2026-<i>01</i>-09</li></ul>
"""

MATCH_PAGE = """
<span class="formation-text">no</span><div class="formation-text away-formation"> </div>
<section class="big player-row"><img class="player-name-x"><b class=player-name>A <i>B</i></b>
<div data-tab=Passing><div></div><br><u class="xg-value">0.1</u></div><div data-tab="attacking">
<u class="xg-value">0.2</u></div><div data-tab="Defending"></div><u class="xg-value">0.3</u>
<svg><circle cx="1" cy='2' r="3"/><CIRCLE R=1 CX=" 5 " cy=1e1></CIRCLE>
<circle cx=x cy=1 r=1></circle></svg>
</section><circle cx=9 cy=9 r=9></circle><div class="player-row"></div>
"""

KEY_HEADER = "Player,Nation,Pos,Squad,Age"
FILES = {
    f"raw/x/{SEASON}/b_standard.csv": (
        '\ufeff\r\n"Player",Nation,Pos,Squad,Age,Min,min,,`a.b`\nAnn,,FW,Reds,25,"1,200",3\n'
    ),
    f"raw/x/{SEASON}/a_stats_.csv": (
        f'{KEY_HEADER},Min,xG\n"A ""B""\r\nC",NA,FW,Reds,25,9\nAnn,,FW,Reds,25,9, 1\nAnn,,FW,Reds,25,,2'
    ),
    f"raw/x/{SEASON}/keys.csv": f"Rk,{KEY_HEADER}\n1,Cy\nRk,{KEY_HEADER}\n\n,\n",
    f"raw/x/{SEASON}/open.csv": f'{KEY_HEADER}\nAnn,"ENG\n',
    f"raw/x/{SEASON}/long.csv": "Player\nAnn,\n",
    f"raw/x/{SEASON}/inches.csv": 'Height,Height\n6\'2",""\n""\n \n',
    f"raw/x/{SEASON}/blank.csv": "\ufeff\n\r\n",
    f"legacy/x/{SEASON}/a.csv": "x_Gls,y_Gls,1_Player,Season\n,2, Ann\\ann ,s\n3,4,\\x\n",
    f"legacy/x/{SEASON}/b.csv": "Player,Ast\nAnn,1\n",
    f"legacy/y/{SEASON}/a.csv": "Name\nAnn\n",
    f"raw/x/h2h/Blues_{SEASON}_h2h.csv": (
        "Opponent,Date,Result\nReds,3/1/2026,W\nGreens,2026-01-04\n"
    ),
}


def write_dirty_copy(source, target):
    """Copy the raw tables, setting 2% of nullable cells to null and adding edge-case rows."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = [
            _inject_nulls(row, NON_NULLABLE_COLUMNS[name]) for row in table.to_pylist()
        ]
        rows += [
            dict(zip(table.column_names, row))
            for row in _make_edge_case_rows().get(name, [])
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _inject_nulls(row, non_nullable):
    """Set random cells to null, seeding on the row's content so duplicates stay identical."""
    rng = random.Random(repr(row))
    return {
        column: value if column in non_nullable or rng.random() > 0.02 else None
        for column, value in row.items()
    }


def _make_edge_case_rows():
    snapshot = {
        "elements": [
            {
                "id": -1,
                "first_name": "Émile",
                "second_name": "d'Or",
                "team_code": 1,
                "now_cost": 0,
            },
            {"id": -1, "first_name": "Twice"},
            {"id": -2},
            {"first_name": "Nobody"},
        ],
        "teams": [
            {"code": 1, "name": "Old Reds"},
            {"code": 1, "name": "Reds"},
            {"name": "Codeless"},
        ],
    }
    entry = {
        "fixture": 1,
        "kickoff_time": "2025-08-01T23:00:00-02:00",
        "minutes": 60,
        "saves": 3,
    }
    history = {
        "history": [{**entry, "total_points": 1}, {**entry, "total_points": 2}, {}]
    }
    search_text = "Reds vs Blues 2026-01-09"
    raw_name = "ÉMILE  d'Or\\x"
    return {
        "season_stats": [
            (
                -1,
                LEAGUE_ID,
                SEASON,
                "standard",
                " 1 ",
                raw_name,
                None,
                "fw",
                "Reds",
                "",
                "",
                "0",
            ),
            (-2, LEAGUE_ID, "", "keeping", "1e0", None),
        ],
        "fixture_rows": [
            (
                -1,
                LEAGUE_ID,
                SEASON,
                NOW,
                "1",
                "9/1/2026",
                "Reds",
                None,
                None,
                None,
                "Blues",
            ),
            (
                -2,
                LEAGUE_ID,
                SEASON,
                NOW,
                "2.9",
                " 2026-01-05\t",
                "Reds",
                None,
                None,
                None,
                "Reds",
            ),
            (
                -3,
                LEAGUE_ID,
                SEASON,
                NOW,
                "3",
                "30/2/2026",
                "Blues",
                "1e400",
                "2 – 1-0",
                ".5",
                "Reds",
            ),
        ],
        "match_logs": [
            (
                f"Reds_{SEASON}_h2h.csv",
                1,
                "2026-01-01",
                None,
                "Reds",
                "L",
                "1",
                "2",
                NOW,
            ),
            (
                f"Reds_{SEASON}_h2h.csv",
                2,
                "2026-01-03",
                None,
                "Blues",
                "",
                None,
                None,
                NOW,
            ),
            (
                f"a/_{SEASON}_h2h.csv",
                1,
                "2026-01-02",
                None,
                "Blues",
                "W",
                "1",
                "0",
                NOW,
            ),
        ],
        "landed_files": [(path, NOW, content) for path, content in FILES.items()],
        "table_pages": [(-1, LEAGUE_ID, "stats", SEASON, None, NOW, STATS_PAGE)],
        "search_pages": [
            (-1, "scores", "Émile d'Or", NOW, SEARCH_PAGE),
            (-2, "scores", search_text, at("2025-12-31T23:55:00"), RESULTS_PAGE),
        ],
        "match_pages": [
            (
                -1,
                "Reds",
                "Blues",
                date(2026, 1, 9),
                at("2026-01-01T00:05:00"),
                MATCH_PAGE,
            ),
            (
                -2,
                "Reds",
                "Blues",
                date(2026, 1, 9),
                at("2026-01-01T00:05:00.001"),
                "blocked",
            ),
        ],
        "api_snapshots": [
            (-3, LEAGUE_ID, NOW, 200, json.dumps(snapshot)),
            (-2, LEAGUE_ID, NOW, 200, "{} {}"),
            (-1, LEAGUE_ID, NOW, 200, "[{}]"),
        ],
        "api_histories": [
            (-3, -2, NOW, 200, " {}\n"),
            (-2, -1, NOW, 200, json.dumps(history)),
            (-1, -1, NOW, 200, "{'history': []}"),
        ],
    }
