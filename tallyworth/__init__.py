"""Portfolio valuation and net-worth analytics for many finance workbooks at once, on PySpark."""

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.session import build_session
from tallyworth.sources.tables import Tables

__all__ = ["STANDARD", "Conventions", "Tables", "build_session"]
