"""Warehouse plans: staging, transforms, mart, metrics, quality and reports."""
