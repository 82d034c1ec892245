"""Initial warehouse load from the publisher's downloads, for any number of segments in one run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tillcast.operators.profiling import profile_segments
from tillcast.plans import layers
from tillcast.plans.collect import COLLECTORS, collect, format_delivery_label
from tillcast.sources import tables
from tillcast.sources.downloads import Downloads
from tillcast.sources.landing import Landing
from tillcast.sources.warehouse import Warehouse


def onboard(
    downloads: Downloads,
    landing: Landing,
    warehouse: Warehouse,
    pulled_at: datetime | None = None,
) -> DataFrame:
    """Ingest all downloads as one batch, build the bronze, silver and gold layers, and profile each segment.

    Only this batch's deliveries are loaded, so a rerun produces the same tables. Retrying a failed run with
    the same `pulled_at` reuses the deliveries that already landed.
    """
    pulled_at = pulled_at or datetime.now(timezone.utc)
    delivery_label = format_delivery_label(pulled_at)
    read = warehouse.read
    for feed in COLLECTORS:
        if not landing.has_delivery(feed, delivery_label):
            collect(feed, downloads, landing, pulled_at)
    layers.load_retail(warehouse, landing, delivery_label)
    layers.load_signals(warehouse, landing, delivery_label)
    layers.refresh_retail(warehouse, read(tables.BRONZE_RETAIL))
    layers.refresh_signals(warehouse, read(tables.BRONZE_SIGNALS))
    layers.build_gold(warehouse, read(tables.SILVER_RETAIL))
    return profile_segments(
        {
            "bronze_retail": read(tables.BRONZE_RETAIL),
            "bronze_signals": read(tables.BRONZE_SIGNALS).withColumnRenamed(
                "signal_value", "value"
            ),
            "silver_retail": read(tables.SILVER_RETAIL),
            "silver_signals": read(tables.SILVER_SIGNALS).withColumnRenamed(
                "signal_value", "value"
            ),
            "gold_features": read(tables.GOLD_FEATURES),
        }
    )
