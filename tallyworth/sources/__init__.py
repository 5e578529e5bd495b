"""Readers for stored tables, workbook exports and quote feed responses."""
