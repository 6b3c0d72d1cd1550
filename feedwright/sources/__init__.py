"""Readers of the landing zone: delivery log, feed files, catalog API log and XML archives."""
