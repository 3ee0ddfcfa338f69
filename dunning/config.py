"""Run parameters and business rules of the notice campaign.

All values that change from run to run (snapshot dates, cooldown month, hash salt,
cohort range) or from business decision to decision (eligibility thresholds, safe
status texts) live here, so jobs take them as arguments instead of hard-coding them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal


@dataclass(frozen=True)
class Threshold:
    """Minimum unrounded book balance for positions of one franchise.

    ``sub_channels`` names the sub-channels the rule covers.  ``None`` makes it the
    franchise default: it applies to every non-NULL sub-channel that no other rule of
    the same franchise names, so a named segment under its own threshold never falls
    back to the default.
    """

    franchise: str
    sub_channels: tuple[str, ...] | None
    minimum: Decimal


# Eligibility thresholds per franchise and sub-channel (balances in currency units).
DEFAULT_THRESHOLDS: tuple[Threshold, ...] = (
    Threshold("INTERNOS", ("BRANCH",), Decimal(50000)),
    Threshold("INTERNOS", ("MIDDLE", "MIDDLE DIGITAL"), Decimal(100000)),
    Threshold("INTERNOS", ("PREMIUM", "PREMIUM DIGITAL"), Decimal(500000)),
    Threshold("EXTERNOS", ("PARTNER AIR", "PARTNER RAIL"), Decimal(200000)),
    Threshold("EXTERNOS", None, Decimal(50000)),
    Threshold("FINANCEIRAS", None, Decimal(50000)),
)

# Product to notice product group; products not listed leave the campaign.
PRODUCT_GROUPS: dict[str, str] = {"CARTAO": "CARTAO", "COMPOSICAO": "RENEG"}

# Holder-type code to label; any other code, NULL included, gets HOLDER_LABEL_OTHER.
HOLDER_LABELS: dict[int, str] = {1: "Correntista", 2: "Nao Correntista", 3: "Ex Correntista"}
HOLDER_LABEL_OTHER = "Não Correntista"

# Fixed values of the vendor's delivery layout.
LAYOUT_RELATIONSHIP = "1-SOCIO MAJORITARIO"
LAYOUT_LEGAL_REPRESENTATIVE = "S"
LAYOUT_GUARANTOR = "S"
LAYOUT_NOTICE_BAND = "31 - 40"
LAYOUT_GROUP = 2


@dataclass(frozen=True)
class CampaignConfig:
    """Parameters of one campaign run."""

    positions_snapshot: int = 20260109
    contracts_snapshot: str = "20260115"
    cooldown_month: int = 202512
    first_notice_month: int = 202501
    salt: str = "Carta_Cartoraria_2025"
    buckets: int = 10000
    treatment_low: int = 1
    treatment_high: int = 2000
    person_type: str = "F"
    managing_areas: tuple[str, ...] = ("BANCO PF", "CARTAO")
    min_days_overdue: int = 90
    max_days_overdue: int = 364
    blocking_codes: tuple[str, ...] = ("H", "T", "C", "Y")
    thresholds: tuple[Threshold, ...] = field(default=DEFAULT_THRESHOLDS)
    contract_safe_text: str = "within contract cap"
    customer_safe_text: str = "within customer cap"
    # Rows of one client or taxpayer root that a join gives to one task.
    rows_per_task: int = 100_000
    # Variants of the selection rules.
    require_contact: bool = False
    try_next_contract: bool = False

    def with_(self, **changes) -> "CampaignConfig":
        return replace(self, **changes)
