"""Incremental versions of the campaign's keyed state, maintained from file streams."""

from dunning.streaming.jobs import (
    contract_cap_stream_latest,
    ledger_stream_documents,
    phone_stream_best,
    population_stream_counts,
    positions_stream_latest,
)

__all__ = [
    "contract_cap_stream_latest",
    "ledger_stream_documents",
    "phone_stream_best",
    "population_stream_counts",
    "positions_stream_latest",
]
