"""Readers: lake tables, raw CSV deliveries and delivery manifests."""
