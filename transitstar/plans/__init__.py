"""The bus-trip build (bronze, silver, gold) and the reports over its tables."""
