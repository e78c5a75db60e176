"""Shared test utilities: input builders, comparison helpers and brute-force reference models."""
