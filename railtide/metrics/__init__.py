"""Metrics per origin-destination pair (OD), train, class and day, built from tickets, bookings and seat snapshots."""
