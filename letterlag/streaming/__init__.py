"""Incremental processing of the delivery gateway's log."""
