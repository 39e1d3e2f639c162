"""Audit reports on producer payloads, delivery completeness and latency."""
