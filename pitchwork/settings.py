"""Default seasons, site URLs and sizes. Each can be overridden by a job parameter."""

STAT_SEASONS = ("2023-2024", "2024-2025", "2025-2026")
CURRENT_SEASON = "2025-2026"
LOG_SEASONS = ("2023-2024", "2024-2025")
MATCH_SEASONS = ("2024-2025", "2025-2026")
LAST_FINISHED_SEASON = "2024-2025"

STATS_SITE = "https://stats.example"
SCORES_SITE = "https://scores.example"
FACTS_SITE = "https://facts.example"

PLAYER_BATCH_SIZE = 50
LEADERBOARD_SIZE = 20
