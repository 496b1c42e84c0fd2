"""Reference implementations of the player and match link lookup jobs."""

from tests.brute_force.tree import parse
from tests.brute_force.values import first, get_latest_pages
from tests.support import read_raw_rows, records, run_sql_statement

SITE = "https://scores.example"


def searched(folder, site, wanted, build_query):
    fetched_pages = [
        p
        for p in read_raw_rows(folder, "search_pages")
        if p.site == site and p.html is not None
    ]
    pages_by_query = get_latest_pages(fetched_pages, lambda page: page.search_text)
    for row in wanted:
        if page := pages_by_query.get(build_query(row)):
            yield row, page.page_id, parse(page.html)


def find_searched_players(folder, duck, site):
    players = records(run_sql_statement(duck, "player_directory"))
    return searched(folder, site, players, lambda player: player.full_name)


def find_first_link(element, path, *terms):
    return first(
        (href, text)
        for href, text in element.links
        if path in href and all(text and term.lower() in text.lower() for term in terms)
    )


def player_link_by_full_name(folder, duck):
    for player, page_id, document in find_searched_players(folder, duck, "scores"):
        if link := find_first_link(document, "/player/", player.full_name):
            yield player.player_id, player.full_name, page_id, SITE + link[0]


def player_link_by_surname(folder, duck):
    for player, page_id, document in find_searched_players(folder, duck, "scores"):
        heading = first(
            d for d in document.find("div") if not d.find() and d.text == "Players"
        )
        section = heading and player.second_name and heading.around("div")
        if section and (
            link := find_first_link(section, "/player/", player.second_name)
        ):
            yield player.player_id, player.second_name, page_id, SITE + link[0]


def player_link_first_hit(folder, duck):
    for player, page_id, document in find_searched_players(folder, duck, "facts"):
        if link := find_first_link(document, "/players/"):
            yield player.player_id, player.full_name, page_id, *link


def pending_players(folder, duck):
    saved_files = {
        file.file_name
        for file in read_raw_rows(folder, "saved_files")
        if file.folder == "players"
    }
    for player_id, name, _, url in sorted(player_link_by_full_name(folder, duck)):
        file_name = f"player_{player_id}_{name}.csv".replace(" ", "_")
        if file_name not in saved_files:
            yield player_id, name, file_name, url


def player_work_batch(folder, duck):
    for position, (player_id, *rest) in enumerate(
        list(pending_players(folder, duck))[:50], 1
    ):
        yield player_id, position, *rest


def match_link_by_teams(folder, duck):
    matches = records(run_sql_statement(duck, "match_work_list"))
    search_pages = searched(
        folder, "scores", matches, lambda match: f"{match.home} {match.away}"
    )
    for match, page_id, document in search_pages:
        if link := find_first_link(document, "/football/", match.home, match.away):
            yield match.match_date, match.home, match.away, page_id, SITE + link[0]


def match_link_by_date(folder, duck):
    keys = {
        (f.match_date, f.home, f.away)
        for f in records(run_sql_statement(duck, "fixtures_master"))
    }
    return find_links_by_date(folder, [key for key in keys if None not in key])


def find_links_by_date(folder, wanted):
    search_pages = searched(
        folder, "scores", wanted, lambda key: "{1} vs {2} {0}".format(*key)
    )
    for key, page_id, document in search_pages:
        results = document.find(word="search-result")
        result = first(
            candidate for candidate in results if str(key[0]) in (candidate.text or "")
        )
        if result and result.links:
            yield *key, page_id, result.links[0][0]
