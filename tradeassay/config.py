"""Compliance lists, thresholds and weights, defined as immutable settings with defaults."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field

# Sanctioned countries. Screening and the baseline rules use the full list; fraud typologies
# and dashboards use the list without Cuba.
HIGH_RISK_COUNTRIES = (
    "Sanctioned_Proxy_Alpha",
    "Sanctioned_Proxy_Beta",
    "Iran",
    "North Korea",
    "Russia",
    "Syria",
)
SANCTIONED_COUNTRIES = (*HIGH_RISK_COUNTRIES, "Cuba")

# Risk score per jurisdiction, from 0 (no risk) to 1 (sanctions proxy).
JURISDICTION_RISK = {
    "Switzerland": 0.05,
    "Australia": 0.06,
    "Japan": 0.07,
    "Germany": 0.08,
    "Canada": 0.08,
    "Singapore": 0.09,
    "United States": 0.10,
    "United Arab Emirates": 0.35,
    "Sanctioned_Proxy_Alpha": 1.0,
    "Sanctioned_Proxy_Beta": 1.0,
}

# Expected days from transaction to shipment, keyed by (origin, destination).
ROUTE_DAYS = {
    ("CHL", "CHN"): 45,
    ("PER", "CHN"): 50,
    ("AUS", "CHN"): 35,
    ("CHL", "USA"): 30,
    ("PER", "USA"): 35,
    ("ZAF", "CHN"): 55,
    ("RUS", "CHN"): 40,
    ("CHL", "DEU"): 55,
    ("AUS", "JPN"): 25,
    ("CAN", "USA"): 15,
    ("CHL", "IND"): 50,
}

# Additional days of document processing per Incoterm.
INCOTERM_DAYS = {"FOB": 0, "CIF": 5, "CFR": 3, "DAP": 10, "EXW": 15, "DDP": 12}

# Maps the public codes of the yearly country indicators to panel column names.
INDICATORS = {
    "NY.GDP.PCAP.CD": "gdp_per_capita",
    "NE.TRD.GNFS.ZS": "trade_openness_pct_gdp",
    "CC.EST": "control_of_corruption",
    "RL.EST": "rule_of_law",
    "RQ.EST": "regulatory_quality",
    "GE.EST": "government_effectiveness",
    "VA.EST": "voice_accountability",
    "PV.EST": "political_stability",
}

# Major metals-trading countries, used as the default peer group for governance comparisons.
PEER_COUNTRIES = tuple(
    "CHN USA DEU JPN IND CHL PER AUS ZAF RUS BRA CAN MEX KOR IDN IRN ARE SAU TUR POL".split()
)

# Valid payment methods in the ledger.
WIRE = "Wire"
LETTER_OF_CREDIT = "Letter_of_Credit"
OPEN_ACCOUNT = "Open_Account"
PAYMENT_METHODS = (WIRE, LETTER_OF_CREDIT, OPEN_ACCOUNT)

# Transaction classification labels.
SUSPICIOUS = "Suspicious"
NOT_SUSPICIOUS = "Non-Suspicious"


@dataclass(frozen=True)
class ScreeningConfig:
    """Sanctions list and jurisdiction risk scores."""

    sanctioned: tuple[str, ...] = SANCTIONED_COUNTRIES
    risk: Mapping[str, float] = field(default_factory=JURISDICTION_RISK.copy)
    unknown_risk: float = 0.5


@dataclass(frozen=True)
class BenfordConfig:
    """Significance level and minimum sample size per vendor for the Benford first-digit test."""

    significance: float = 0.05
    min_amounts: int = 20


@dataclass(frozen=True)
class SmurfingConfig:
    """Thresholds and weights for the three smurfing (invoice splitting) signals."""

    natural_variation: float = 0.5
    burst_days: int = 7
    ordinary_burst: int = 2
    full_burst: int = 5
    round_limits: tuple[float, ...] = (1_000.0, 5_000.0, 10_000.0, 50_000.0, 100_000.0)
    near_band: tuple[float, float] = (0.85, 0.999)
    full_near_share: float = 0.15
    uniformity_weight: float = 0.4
    burst_weight: float = 0.3
    near_weight: float = 0.3
    anomaly_above: float = 0.5


@dataclass(frozen=True)
class VelocityConfig:
    """Settings for scoring vendor velocity from same-day transactions and a short mean interval."""

    min_deals: int = 3
    same_day_factor: float = 3.0
    busy_gap_days: float = 3.0
    busy_above_deals: int = 20
    busy_score: float = 0.5
    anomaly_above: float = 0.4


@dataclass(frozen=True)
class DetectorConfig:
    """The settings of all six detectors."""

    screening: ScreeningConfig = field(default_factory=ScreeningConfig)
    price_zscore_limit: float = 2.5
    benford: BenfordConfig = BenfordConfig()
    smurfing: SmurfingConfig = SmurfingConfig()
    velocity: VelocityConfig = VelocityConfig()
    outlier_significance: float = 0.005


@dataclass(frozen=True)
class DetectorWeights:
    """Detector weights in the suspicion index. Weights that sum to 1 give a 0-100 index."""

    jurisdiction: float = 0.25
    pricing: float = 0.25
    benford: float = 0.15
    smurfing: float = 0.15
    velocity: float = 0.10
    statistical: float = 0.10

    def __post_init__(self) -> None:
        weights = astuple(self)
        if min(weights) < 0 or not any(weights):
            raise ValueError(
                f"No weight may be negative, and one must be positive: {self}"
            )


# Transactions with a suspicion index at or above this value are labelled suspicious.
SUSPICION_THRESHOLD = 35.0


@dataclass(frozen=True)
class BaselineRules:
    """Settings for the six baseline rules used to benchmark the composite suspicion index."""

    sanctioned: tuple[str, ...] = SANCTIONED_COUNTRIES
    price_deviation: float = 0.08
    small_quantile: float = 0.25
    high_quantile: float = 0.99
    round_unit: float = 1_000.0
    min_small_deals: int = 4
    suspicious_from: int = 2


@dataclass(frozen=True)
class FraudRules:
    """Settings for the three rules that assign a fraud typology."""

    over_invoicing_ratio: float = 1.2
    structuring_band: tuple[float, float] = (9_800.0, 10_000.0)
    sanctioned: tuple[str, ...] = HIGH_RISK_COUNTRIES


@dataclass(frozen=True)
class AlertRules(FraudRules):
    """Settings for the alert rules evaluated on each incoming transaction."""

    sanctioned: tuple[str, ...] = SANCTIONED_COUNTRIES
    price_deviation: float = 0.15
    round_unit: float = 1_000.0


@dataclass(frozen=True)
class MonitoringConfig:
    """Settings for the recurring monitoring reports and the compliance view."""

    proxy_word: str = "sanctioned"
    embargoed: tuple[str, ...] = ("Iran", "North Korea", "Syria", "Russia")
    structuring_band: tuple[float, float] = (8_000.0, 9_999.0)
    min_structured_deals: int = 3
    price_deviation: float = 0.15
    spike_days: int = 7
    spike_deals: int = 10
    top_vendors: int = 10


@dataclass(frozen=True)
class Structuring:
    """Settings for detecting payments structured to avoid a reporting threshold."""

    threshold: float = 10_000.0
    near_shares: tuple[float, float] = (0.85, 0.999)
    round_unit: float = 100.0
    rapid_hours: int = 24
    lookback_hours: int = 720

    @property
    def near_band(self) -> tuple[float, float]:
        """Lower and upper bounds for amounts considered just below the threshold."""
        low, high = (round(ratio * self.threshold, 6) for ratio in self.near_shares)
        return low, high


@dataclass(frozen=True)
class ShipmentDelayConfig:
    """Expected transaction-to-shipment delays and the tolerances, in days, used to grade them."""

    route_days: Mapping[tuple[str, str], int] = field(default_factory=ROUTE_DAYS.copy)
    unknown_route_days: int = 45
    incoterm_days: Mapping[str, int] = field(default_factory=INCOTERM_DAYS.copy)
    early_slack: int = 10
    late_slack: int = 15
    medium_overrun: int = 30
    high_overrun: int = 90
