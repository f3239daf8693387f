"""Dashboards: sets of small panel tables that are refreshed together for a charting tool."""
