"""Warehouse, mart, matrix, model and serving jobs."""
