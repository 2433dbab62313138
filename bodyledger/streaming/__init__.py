"""Incremental refresh of the warehouse as new wearable exports land."""
