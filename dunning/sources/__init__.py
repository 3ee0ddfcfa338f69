"""Declared schemas, table readers and writers of the campaign's inputs and outputs."""

from dunning.sources.schemas import SCHEMAS, LAYOUT_SCHEMA, INPUT_TABLES
from dunning.sources.tables import CampaignTables, read_table, snapshot_scan

__all__ = ["SCHEMAS", "LAYOUT_SCHEMA", "INPUT_TABLES", "CampaignTables", "read_table", "snapshot_scan"]
