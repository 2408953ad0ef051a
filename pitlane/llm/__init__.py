"""Preparation of training text: filters, near-duplicate search, mixing and token files."""
