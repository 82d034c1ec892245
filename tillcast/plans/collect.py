"""Collectors that ingest each feed's download as a new delivery in the landing folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tillcast.operators import extracts
from tillcast.sources.downloads import Downloads
from tillcast.sources.landing import Landing

# Maps each feed to its download reader and its transform to the landing schema.
COLLECTORS = {
    "retail": (Downloads.retail, extracts.standardize_retail),
    "cpi": (Downloads.cpi, extracts.prepare_cpi),
    "fuel": (Downloads.fuel, extracts.prepare_fuel_prices),
    "trends": (Downloads.trends, extracts.prepare_trends),
}


def collect(
    feed: str, downloads: Downloads, landing: Landing, pulled_at: datetime | None = None
) -> DataFrame:
    """Ingest a feed's download, timestamped and labelled with `pulled_at` (default: now); return the rows written."""
    read, transform = COLLECTORS[feed]
    pulled_at = (pulled_at or datetime.now()).astimezone(timezone.utc)
    return landing.deliver(
        feed, transform(read(downloads), pulled_at), format_delivery_label(pulled_at)
    )


def format_delivery_label(pulled_at: datetime) -> str:
    """Format a pull timestamp, in UTC, as the label for its deliveries."""
    return f"{pulled_at.astimezone(timezone.utc):%Y%m%dT%H%M%S%f}"
