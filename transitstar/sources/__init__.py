"""Landed raw tables, lake catalog tables and bronze snapshot runs."""
