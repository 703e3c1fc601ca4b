"""Business parameters of a rewards run, gathered in one immutable object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Commute modes whose home-to-office distance is checked, with their limit in km.
ACTIVE_MODE_LIMITS_KM = {
    "Marche/running": 15.0,
    "Vélo/Trottinette/Autres": 25.0,
}

# The four commute modes accepted by the quality checks and expectations.
VALID_TRANSPORT_MODES = (
    "Marche/running",
    "Vélo/Trottinette/Autres",
    "véhicule thermique/électrique",
    "Transports en commun",
)

# Whole-value fixes applied to declared sport labels.
SPORT_LABEL_FIXES = {"Runing": "Running"}

# Stored reward categories.
CATEGORY_BOTH = "Prime + Bien-être"
CATEGORY_BONUS_ONLY = "Prime uniquement"
CATEGORY_WELLNESS_ONLY = "Bien-être uniquement"
CATEGORY_NONE = "Aucun avantage"

# Commute statuses and their fixed reasons.
STATUS_NOT_CHECKED = "N/A"
STATUS_UNKNOWN = "INCONNU"
STATUS_OK = "OK"
STATUS_ALERT = "ALERTE"
REASON_NOT_CHECKED = "Mode non contrôlé"
REASON_UNKNOWN = "Distance non calculable"
REASON_SUSPECT_SUFFIX = " — déclaration suspecte"


@dataclass(frozen=True)
class Policy:
    """Parameters of one rewards run.

    Operators that depend on the calendar take ``as_of`` from here instead of
    reading the clock, so a rerun on the same inputs gives the same rows.
    """

    bonus_rate: float = 0.05
    wellness_days: int = 5
    min_activities: int = 15
    active_mode_limits_km: dict = field(default_factory=lambda: dict(ACTIVE_MODE_LIMITS_KM))
    valid_transport_modes: tuple = VALID_TRANSPORT_MODES
    office_lat: float = 43.5657
    office_lon: float = 3.9001
    earth_radius_km: float = 6371.0
    quality_threshold: int = 80
    pipeline_version: str = "3.1.0"
    as_of: dt.date = dt.date(2026, 6, 1)
    provider: str = "google"
    sport_label_fixes: dict = field(default_factory=lambda: dict(SPORT_LABEL_FIXES))
    product_name: str = "Mobilité active"
    individual_messages: int = 3

    def with_(self, **changes) -> "Policy":
        """Return a copy with some parameters changed."""
        return replace(self, **changes)

    @property
    def active_modes(self) -> list[str]:
        return list(self.active_mode_limits_km)


DEFAULT_POLICY = Policy()
