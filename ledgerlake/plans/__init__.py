"""Warehouse jobs composed from the operators: layers, marts and reports."""
