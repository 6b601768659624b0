"""Tables for the dashboard's history, forecast and evaluation pages."""
