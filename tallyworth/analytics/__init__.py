"""Audits, performance metrics and models that build on the core reports."""
