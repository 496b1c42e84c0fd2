"""Reference implementations of the landed-file jobs, using the standard library's CSV reader."""

import csv
import io
import re
from collections import Counter, defaultdict

from tests.brute_force.values import day, first, number
from tests.support import read_raw_rows, records, run_sql_statement, to_tuples

KEY_COLUMNS = ("Player", "Nation", "Pos", "Squad", "Age")
NULL_VALUES = {"", "NA", "N/A", "n/a", "nan", "NaN", "null", "None"}


def read(content):
    """Parse CSV text into column names and dict records, or return (None, []) if unreadable."""
    reader = csv.reader(
        io.StringIO(content.removeprefix("\ufeff"), newline=""), strict=True
    )
    try:
        header, *rows = filter(None, reader)
    except (csv.Error, ValueError):
        return None, []
    if any(len(row) > len(header) for row in rows):
        return None, []
    names = []
    for index, name in enumerate(header):
        duplicate_count = header[:index].count(name)
        names.append(
            f"Unnamed: {index}"
            if not name
            else f"{name}.{duplicate_count}" if duplicate_count else name
        )
    return names, [
        {n: v for n, v in zip(names, row) if v not in NULL_VALUES} for row in rows
    ]


def csv_files(folder, pattern=".*"):
    for file in read_raw_rows(folder, "landed_files"):
        if re.fullmatch(pattern + r"\.csv", file.path):
            file.name = file.path.rpartition("/")[2]
            file.columns, file.records = read(file.content)
            yield file


def folders(folder, pattern):
    files_by_partition = defaultdict(list)
    files = csv_files(folder, pattern)
    for file in sorted(
        files, key=lambda file: ("standard" not in file.name, file.name)
    ):
        if file.columns:
            files_by_partition[tuple(file.path.split("/")[1:3])].append(file)
    return files_by_partition.items()


def csv_folder_scan(folder, duck):
    for file in csv_files(folder):
        for row_no, record in enumerate(file.records, 1):
            for name, value in record.items():
                yield file.path, row_no, name, value


def merge_players(folder):
    players = defaultdict(dict)
    for partition, files in folders(
        folder, "raw/[^/]+/(2023-2024|2024-2025|2025-2026)/[^/]+"
    ):
        seen_columns = {"Rk", *KEY_COLUMNS}
        for file in (file for file in files if set(KEY_COLUMNS) <= set(file.columns)):
            first_records = {
                tuple(map(record.get, KEY_COLUMNS)): record
                for record in reversed(file.records)
            }
            for key, record in first_records.items():
                if key[0] != "Player":
                    players[*partition, *key] |= {
                        n: v for n, v in record.items() if n not in seen_columns
                    }
            seen_columns |= set(file.columns)
    return players


def season_folders_consolidate(folder, duck):
    for key, stats in merge_players(folder).items():
        for entry in stats.items() or [(None, None)]:
            yield *key, *entry


def legacy_folders_consolidate(folder, duck):
    for partition, files in folders(folder, "legacy/[^/]+/[^/]+/[^/]+"):
        join_key = first(
            name for file in files for name in file.columns if "Player" in name
        )
        seen_stats = set()
        for file in (file for file in files if join_key in file.columns):
            first_records = {
                r.get(join_key, "").split("\\")[0].strip(): r
                for r in reversed(file.records)
            }
            for column in file.columns:
                stat = column.rpartition("_")[2]
                if column != join_key and stat not in seen_stats:
                    seen_stats.add(stat)
                    yield from (
                        (*partition, player, stat, record[column])
                        for player, record in first_records.items()
                        if player and column in record
                    )


def csv_header_gate(folder, duck):
    for file in csv_files(folder, "(?!.*/h2h/).*"):
        if file.columns is None:
            yield file.path, "unreadable", None, None, None, None, None
            continue
        missing_keys = (
            ",".join(key for key in KEY_COLUMNS if key not in file.columns) or None
        )
        candidates = ("Player", "Player_Player", *file.columns)
        player_column = first(
            name for name in candidates if name in file.columns and "Player" in name
        )
        empty_columns = set(file.columns).difference(*file.records)
        counts = len(file.records), len(file.columns), len(empty_columns)
        yield file.path, (
            "missing_keys" if missing_keys else "ok"
        ), missing_keys, player_column, *counts


def csv_schema_drift(folder, duck):
    files_by_kind = defaultdict(list)
    for file in csv_files(folder, "raw/.*_stats_[^/]*"):
        if file.columns:
            files_by_kind[file.name.partition("_stats_")[0]].append(file)
    for kind, files in files_by_kind.items():
        column_counts = Counter(name for file in files for name in file.columns)
        expected_columns = {
            name for name, count in column_counts.items() if count > len(files) / 2
        }
        for file in files:
            for name in expected_columns ^ set(file.columns):
                yield file.path, name, kind, (
                    "missing" if name in expected_columns else "extra"
                )


def stream_landed_files(folder, duck):
    for file in read_raw_rows(folder, "landed_files"):
        columns, rows = read(file.content)
        if file.path.endswith(".csv"):
            status = "loaded" if columns else "unreadable"
            yield file.path, file.modified_at, status, len(rows), sum(map(len, rows))
        else:
            yield file.path, file.modified_at, "ignored", 0, 0


def h2h_merge_new_files(folder, duck):
    reports = []
    for file in csv_files(folder, ".*/h2h/[^/]+_[^_/]+_h2h"):
        team, season, _ = file.name.rsplit("_", 2)
        for line_no, record in enumerate(file.records):
            if "Opponent" in record and day(record.get("Date")):
                meeting = (
                    team.replace("_", " "),
                    record["Opponent"],
                    day(record["Date"]),
                    season,
                )
                goals = number(record.get("Goals_For")), number(
                    record.get("Goals_Against")
                )
                row = (
                    *meeting,
                    record.get("Competition"),
                    first(record.get("Result", "")),
                    *goals,
                )
                reports.append((season, file.path, line_no, row))
    incoming = {
        (*sorted(row[:2]), row[2]): row for *_, row in sorted(reports, reverse=True)
    }
    existing = {
        (*sorted(row[:2]), row[2]): row
        for row in to_tuples(run_sql_statement(duck, "h2h_master"))
    }
    for key in incoming.keys() | existing.keys():
        if key not in existing:
            yield *incoming[key], "inserted"
        elif (
            key in incoming
            and existing[key][5] is None
            and incoming[key][5] is not None
        ):
            yield *incoming[key], "updated"
        else:
            yield *existing[key], "kept"


def season_master_upsert(folder, duck):
    existing = {}
    for row in records(run_sql_statement(duck, "player_season_master")):
        key = row.season, row.player, row.nation, row.pos, row.squad, row.age
        existing[key] = [row.minutes, row.gls, row.ast, row.xg, row.xag]
    by_league = sorted(
        merge_players(folder).items(), key=lambda item: item[0][0], reverse=True
    )
    incoming = {
        key[1:]: [
            number(stats.get(name)) for name in ("Min", "Gls", "Ast", "xG", "xAG")
        ]
        for key, stats in by_league
        if key[1] == "2025-2026"
    }
    for key in incoming.keys() | existing.keys():
        old_stats = existing.get(key, [None] * 5)
        merged_stats = [
            old if new is None else new
            for old, new in zip(old_stats, incoming.get(key, old_stats))
        ]
        action = "kept" if merged_stats == old_stats else "updated"
        yield *key, *merged_stats, action if key in existing else "inserted"
