"""The three feature profiles used to predict fantasy points."""

from __future__ import annotations

from dataclasses import dataclass

from pitchwork.errors import PitchworkError
from pitchwork.plans.player_seasons import CLUB_RECORD_COLUMNS

TARGET = "fantasy_points"
PREDICTION = "predicted_points"
CATEGORIES = ("squad", "position")
SEED = 42

_CORE_FEATURES = (
    "xg_p90",
    "xag_p90",
    "gls_minus_xg",
    "ast_minus_xag",
    "starts",
    "minutes",
    "nineties",
    "crdy",
    "crdr",
)


@dataclass(frozen=True)
class Profile:
    """A model's inputs: numeric features from one stored table, plus the `CATEGORIES`."""

    name: str
    feature_table: str
    numeric_features: tuple[str, ...]
    zero_if_missing: tuple[str, ...] = ()

    def features_among(self, columns: list[str]) -> list[str]:
        """Return the profile's numeric features that are present in `columns`."""
        return [name for name in self.numeric_features if name in columns]


BASE = Profile("base", "player_features", (*_CORE_FEATURES, "sca_p90", "touches_p90"))
EXPERIMENT = Profile("experiment", "player_features", _CORE_FEATURES, ("crdy", "crdr"))
H2H = Profile("h2h", "player_h2h_features", (*_CORE_FEATURES, *CLUB_RECORD_COLUMNS))
PROFILES = {profile.name: profile for profile in (BASE, EXPERIMENT, H2H)}


def profile_named(name: str) -> Profile:
    """Look up a profile by the name passed as a job argument."""
    if name not in PROFILES:
        raise PitchworkError(
            f"there is no profile {name!r}; choose one of {', '.join(PROFILES)}"
        )
    return PROFILES[name]
