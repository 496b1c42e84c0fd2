"""Compare the page, link and file jobs with pure-Python reference implementations."""

import pytest

from pitchwork.jobs import audits, collection, landing, pages, upserts
from pitchwork.streaming.files import stream_landed_files
from tests.brute_force import files as slow_files
from tests.brute_force import links as slow_links
from tests.brute_force import pages as slow_pages
from tests.support import assert_same_rows, job_name

PAGE_JOBS = [
    pages.html_table_cells,
    pages.stat_pages_extract,
    pages.stat_pages_extract_joined_headers,
    pages.stat_pages_harvest,
    pages.stat_pages_master,
    pages.schedule_pages_extract,
    pages.schedule_pages_harvest,
    pages.match_log_pages_extract,
    pages.page_comments,
    pages.page_links,
    pages.match_formations,
    pages.match_pages_harvest,
    pages.player_heatmap_centres,
]
LINK_JOBS = [
    collection.player_link_by_full_name,
    collection.player_link_by_surname,
    collection.player_link_first_hit,
    collection.player_work_batch,
    collection.match_link_by_teams,
    collection.match_link_by_date,
]
FILE_JOBS = [
    landing.csv_folder_scan,
    landing.season_folders_consolidate,
    landing.legacy_folders_consolidate,
    audits.csv_header_gate,
    audits.csv_schema_drift,
    upserts.h2h_merge_new_files,
    upserts.season_master_upsert,
    stream_landed_files,
]


@pytest.mark.parametrize("job", PAGE_JOBS, ids=job_name)
def test_page_job(job, result_of, data_dir):
    assert result_of(job).num_rows > 0
    assert_same_rows(result_of(job), getattr(slow_pages, job.__name__)(data_dir))


@pytest.mark.parametrize("job", LINK_JOBS, ids=job_name)
def test_link_job(job, result_of, data_dir, duck):
    assert result_of(job).num_rows > 0
    assert_same_rows(result_of(job), getattr(slow_links, job.__name__)(data_dir, duck))


@pytest.mark.parametrize("job", FILE_JOBS, ids=job_name)
def test_file_job(job, result_of, data_dir, duck):
    assert result_of(job).num_rows > 0
    assert_same_rows(result_of(job), getattr(slow_files, job.__name__)(data_dir, duck))
