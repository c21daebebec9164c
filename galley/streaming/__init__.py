"""Structured Streaming jobs: keep demand, order lines and actions current as data arrives."""
