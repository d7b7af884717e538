"""Sources for loading events, orders and the catalog into Spark."""
