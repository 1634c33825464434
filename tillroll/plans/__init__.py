"""Batch jobs: each reads a ``Shop`` or stored marts, composes operators and writes to a ``Warehouse``."""
