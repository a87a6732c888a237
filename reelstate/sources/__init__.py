"""Readers for the raw inputs: event feeds, landing trees, API responses and id exports."""
