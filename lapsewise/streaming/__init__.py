"""Structured Streaming jobs over the debit stream and the registrar feed."""
