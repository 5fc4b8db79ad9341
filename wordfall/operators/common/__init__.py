"""Shared utilities for distributed joins, rankings and iterative algorithms."""
