"""Runnable jobs: each takes a session and the folder holding the tables.

``analyses`` binds the clean panel to every batch analysis, ``loading`` holds
the ingestion and table jobs, ``streams`` the Structured Streaming jobs and
``reports`` the end-to-end refreshes that save many result tables at once.
"""
