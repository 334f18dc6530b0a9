"""Constants of the risk engine, in one frozen place.

Every number that shapes a score lives here so that a job can be re-run with
different bands or weights without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType

# The four scoring dimensions, in the order they are reported everywhere.
DIMENSIONS = ("behavioral", "temporal", "geo", "device")

# Composite weights per dimension; a dimension outside this list weighs 0.25.
DIMENSION_WEIGHTS = MappingProxyType(
    {"behavioral": 0.30, "temporal": 0.20, "geo": 0.25, "device": 0.25}
)
DEFAULT_DIMENSION_WEIGHT = 0.25

# Card verification result codes and their risks; any other code is 0.5.
CVV_RISK = MappingProxyType({"M": 0.0, "N": 0.9, "P": 0.4, "S": 0.7, "U": 0.3})
CVV_DEFAULT_RISK = 0.5

# Card feed code books (case-sensitive); unknown or null codes decode to "Unknown".
DEVICE_TYPE_CODES = MappingProxyType({"P": "PC", "M": "Mobile", "C": "Console", "O": "Other"})
BROWSER_CODES = MappingProxyType({"I": "IE", "C": "Chrome", "F": "Firefox", "O": "Other"})
PAYMENT_CODES = MappingProxyType(
    {"C": "CreditCard", "D": "DebitCard", "P": "PayPal", "K": "Check", "H": "Cash", "O": "Other"}
)
CARD_CODES = MappingProxyType({"M": "Magnetic", "C": "Chip"})

# Rule scorecard: cities that earn the high location points (compared lower-cased).
SCORECARD_CITIES = ("mumbai", "delhi", "dubai", "singapore")

# Decision texts of the label rule.
REASON_HIGH = "Fallback: at least one agent flagged High risk."
REASON_MEDIUM = "Fallback: at least one agent flagged Medium risk."
REASON_LOW = "Fallback: no agent flagged elevated risk."

# Status and verdict per action, and the stock explanation per status.
STATUS_BY_ACTION = MappingProxyType({"BLOCK": "FLAGGED", "ALLOW": "CLEAR"})
VERDICT_BY_STATUS = MappingProxyType(
    {
        "FLAGGED": "Fraud Detected",
        "REVIEW": "Manual Review Recommended",
        "CLEAR": "Transaction Cleared",
    }
)
STOCK_EXPLANATION = MappingProxyType(
    {
        "FLAGGED": "Multiple agents flagged high-risk signals across behavioral, temporal, "
        "geographic, and device dimensions.",
        "REVIEW": "Some agents detected anomalies that deviate from the customer's "
        "established patterns.",
        "CLEAR": "All agent assessments stayed within acceptable risk thresholds.",
    }
)


@dataclass(frozen=True)
class Bands:
    """Label bands: below `medium` is Low, below `high` is Medium, else High."""

    medium: float = 0.33
    high: float = 0.66


@dataclass(frozen=True)
class SignalParams:
    """Parameters of the per-dimension signals."""

    z_threshold: float = 1.5
    constant_history_risk: float = 0.1824
    hour_decay: float = 0.3
    deviation_weight: float = 0.6
    rarity_weight: float = 0.4
    missing_temporal_risk: float = 0.3
    distance_center_km: float = 500.0
    distance_scale_km: float = 200.0
    speed_center_kmh: float = 900.0
    speed_scale_kmh: float = 100.0
    min_travel_seconds: float = 60.0
    earth_radius_km: float = 6371.0
    age_center_days: float = 30.0
    age_scale_days: float = 20.0
    missing_composite_risk: float = 0.5
    behavioral_weights: tuple = (1.0, 1.0, 1.0, 1.0)  # amount, cvv, age, rejects
    geo_weights: tuple = (1.0, 1.0, 1.0)  # distance, travel, mismatch
    device_weights: tuple = (1.0, 1.0, 1.0, 1.0, 1.0)  # novelty, rarity, proxy, browser, type


@dataclass(frozen=True)
class SkewParams:
    """How hot customers are split.

    A customer with more than `rows_per_split` history rows is spread over
    ceil(rows / rows_per_split) buckets, so no single
    task holds a whole hot customer in a window.  The hot-customer list is
    broadcast only when it has at most `max_broadcast_keys` rows.
    """

    rows_per_split: int = 2_000_000
    max_broadcast_keys: int = 200_000


@dataclass(frozen=True)
class EngineConfig:
    bands: Bands = field(default_factory=Bands)
    signals: SignalParams = field(default_factory=SignalParams)
    skew: SkewParams = field(default_factory=SkewParams)
    # Dimension tables (locations) are broadcast only below this many rows.
    max_broadcast_rows: int = 1_000_000


DEFAULT_CONFIG = EngineConfig()
