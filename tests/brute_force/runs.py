"""Reference implementations of the multi-source jobs, built on the pure Python parsers."""

import re
from collections import defaultdict
from statistics import mean

from tests.brute_force import files, links, pages
from tests.brute_force.values import get_cell, day, first, get_latest_pages, number
from tests.support import read_raw_rows

FILE_HEADERS = (
    "Date",
    "Competition",
    "Opponent",
    "Result",
    "Goals_For",
    "Goals_Against",
)
PAGE_HEADERS = ("Date", "Comp", "Opponent", "Result", "GF", "GA")


def read_file_logs(folder):
    for file in read_raw_rows(folder, "landed_files"):
        if "/h2h/" in file.path:
            log_rows = [
                tuple(map(record.get, FILE_HEADERS))
                for record in files.read(file.content)[1]
            ]
            yield file.path.rpartition("/")[2], file.path, "file", log_rows


def read_page_logs(folder):
    team_pages = [
        page for page in pages.read_pages(folder, "match_log") if page.team is not None
    ]
    parsed_pages = pages.with_table(team_pages, word="stats_table")
    valid_pages = [
        page for page in parsed_pages if set(PAGE_HEADERS) <= set(page.table.names)
    ]
    logs = get_latest_pages(
        valid_pages, lambda page: f"{page.team.replace(' ', '_')}_{page.season}_h2h.csv"
    )
    for name, page in logs.items():
        rows = pages.get_dated_rows(page.table)
        log_rows = [
            [get_cell(page.table.names, row, header) for header in PAGE_HEADERS]
            for row in rows
        ]
        yield name, name, "page", log_rows


def build_meetings(logs):
    reports = []
    for name, path, source, log_rows in logs:
        name_match = re.fullmatch(r"(?s)(.+)_([^_]+)_h2h\.csv", name)
        for line_no, (date, competition, opponent, result, *goals) in enumerate(
            log_rows
        ):
            if name_match and opponent is not None and day(date):
                meeting = (
                    name_match[1].replace("_", " "),
                    opponent,
                    day(date),
                    name_match[2],
                    competition,
                )
                row = *meeting, first(result or ""), *map(number, goals), name, source
                reports.append((name_match[2], name, path, line_no, row))
    return {
        (*sorted(row[:2]), row[2]): row for *_, row in sorted(reports, reverse=True)
    }.values()


def log_folders_consolidate(folder):
    file_logs = list(read_file_logs(folder))
    file_names = {name for name, *_ in file_logs}
    return build_meetings(
        file_logs + [log for log in read_page_logs(folder) if log[0] not in file_names]
    )


def compute_club_records(folder):
    """Map (season, club) to win rate and mean goals, home then away, using only page data."""
    history = defaultdict(list)
    side_stats = defaultdict(lambda: ([], []))
    for team, opponent, date, _, _, result, scored, conceded, *_ in build_meetings(
        read_page_logs(folder)
    ):
        if team == opponent:
            history[team, team].append((date, result in ("W", "L"), scored))
        else:
            history[team, opponent].append((date, result == "W", scored))
            history[opponent, team].append((date, result == "L", conceded))

    def compute_means(pairs):
        non_null_values = [
            [value for value in values if value is not None] for values in zip(*pairs)
        ]
        return [mean(values) if values else None for values in non_null_values] or [
            0,
            0,
        ]

    for _, _, _, season, _, date, home, away, *_ in pages.schedule_pages_extract(
        folder
    ):
        for side, clubs in enumerate([(home, away), (away, home)]):
            prior_results = [
                meeting[1:] for meeting in history[clubs] if date and meeting[0] < date
            ]
            side_stats[season, clubs[0]][side].append(compute_means(prior_results))
    return {
        key: [value or 0 for side in sides for value in compute_means(side)]
        for key, sides in side_stats.items()
        if key[1] is not None and all(sides)
    }


def match_harvest_run(folder):
    scheduled_keys = {
        (day(row[5]), row[6], row[8]) for row in pages.schedule_pages_harvest(folder)
    }
    match_keys = [key for key in scheduled_keys if None not in key]
    search_pages = links.searched(
        folder, "scores", match_keys, lambda key: "{1} vs {2} {0}".format(*key)
    )
    searched_keys = {key for key, *_ in search_pages}
    hrefs = {row[:3]: row[4] for row in links.find_links_by_date(folder, match_keys)}
    point_counts = {row[:2]: row[3] for row in pages.player_heatmap_centres(folder)}
    players_by_match = defaultdict(list)
    for row in pages.match_pages_harvest(folder):
        players_by_match[row[2:5]].append(row)
    for key in match_keys:
        if key in hrefs and (rows := players_by_match[key]):
            counts = len(rows), sum(point_counts[row[:2]] > 0 for row in rows)
            yield *key, "collected", hrefs[key], rows[0][0], *rows[0][6:8], *counts
        else:
            status = ["not_searched", "no_link", "no_players"][
                (key in searched_keys) + (key in hrefs)
            ]
            yield *key, status, hrefs.get(key), None, None, None, 0, 0
