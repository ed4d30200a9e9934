"""Omnichannel inventory on Spark: from raw sale and restock events to stock levels and alerts."""
