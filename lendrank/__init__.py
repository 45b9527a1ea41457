"""Retail-lending lead scoring on Apache Spark.

Estimates each customer's repayment capacity from the bank's transaction ledger and their loan intent from its app
event log. The package builds features, models, a ranked lead list with explanations, and reports from both sources.

Use a `LeadBook` for analysis, or a `Workspace` with the jobs in `lendrank.plans` to publish results.
"""

from lendrank.plans.book import LeadBook
from lendrank.plans.workspace import Scenario, Workspace
from lendrank.settings import Settings

__all__ = ["LeadBook", "Scenario", "Settings", "Workspace"]
__version__ = "0.1.0"
