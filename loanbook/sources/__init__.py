"""Declared schemas and readers of the loan-book extracts."""
