"""Campaign-audience jobs for debt-collection notices, written as Spark DataFrame plans.

The package selects overdue customers from large daily account tables, attaches
contacts, checks earlier notices, interest caps and a suppression ledger, completes
tax ids with their check digits and splits customers into stable treatment and
control cohorts.  Every step is a lazy DataFrame transformation so Catalyst can
prune columns, push filters into the Parquet scans and choose join strategies.
"""

from dunning.config import CampaignConfig, Threshold

__all__ = ["CampaignConfig", "Threshold"]
