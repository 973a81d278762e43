"""Schemas, text formats and readers for the shop's input feeds."""
