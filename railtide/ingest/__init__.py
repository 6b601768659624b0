"""Ingestion of spreadsheet report drops into the ticket, booking and occupancy tables."""
