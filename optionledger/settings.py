"""Run parameters shared by every job."""

from __future__ import annotations

from decimal import Decimal

# Business date stamped on every layer when a caller gives none.
DEFAULT_RUN_DATE = "2026-09-04"

# Share of the net price taken as production cost when no cost is known.
DEFAULT_COST_RATIO = Decimal("0.45")

# Label written wherever a text field is missing.
UNKNOWN = "Unknown"
