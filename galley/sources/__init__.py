"""Readers of the booking tables and of landed JSON pages."""
