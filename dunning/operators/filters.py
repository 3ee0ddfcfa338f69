"""Row filters of the campaign, shared by the jobs that need the same population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.config import PRODUCT_GROUPS, CampaignConfig
from dunning.functions.rules import eligibility


def population_condition(cfg: CampaignConfig):
    """Individuals in the managed areas, inside the arrears window, without a blocking
    contact code (NULL code means no block).  Comparisons are exact."""
    block = F.col("block_code")
    return (
        (F.col("person_type") == F.lit(cfg.person_type))
        & F.col("managing_area").isin(list(cfg.managing_areas))
        & F.col("days_overdue").between(cfg.min_days_overdue, cfg.max_days_overdue)
        & (block.isNull() | ~block.isin(list(cfg.blocking_codes)))
    )


def overdue_population_rows(positions: DataFrame, cfg: CampaignConfig, snapshot: int | None = None) -> DataFrame:
    """Positions rows of the run's snapshot that belong to the overdue population.

    ``snapshot=None`` uses the configured positions snapshot; pass ``False`` to skip
    the snapshot test (used when comparing several snapshots).
    """
    rows = positions
    if snapshot is not False:
        value = cfg.positions_snapshot if snapshot is None else snapshot
        rows = rows.where(F.col("snapshot") == F.lit(value))
    return rows.where(population_condition(cfg))


def qualifying_positions(positions: DataFrame, cfg: CampaignConfig, snapshot: int | None = None) -> DataFrame:
    """Population rows that reach their segment threshold and whose product is part of
    the campaign; ``snapshot`` as in ``overdue_population_rows``."""
    return overdue_population_rows(positions, cfg, snapshot).where(
        eligibility(cfg.thresholds) & F.col("product").isin(list(PRODUCT_GROUPS))
    )


def drop_header_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop header lines kept as data (the column holds its own name) and NULL values."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(column)))


def active_contract_rows(contracts: DataFrame, debtors: DataFrame, snapshot: str) -> DataFrame:
    """Open, non-litigated collection contracts of a snapshot whose client is in the
    client master of the same snapshot (left semi join; NULL keys never match)."""
    clients = debtors.where(F.col("snapshot") == F.lit(snapshot)).select("client_key")
    return (
        contracts.where(
            (F.col("snapshot") == F.lit(snapshot))
            & (F.col("in_litigation") == F.lit("N"))
            & (F.col("closure_code") == F.lit("00"))
        )
        .join(clients, "client_key", "left_semi")
    )
