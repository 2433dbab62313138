"""Readers that turn raw exports into typed source tables."""
