"""Models trained on silver tables: delivery segments, delivery time and review sentiment."""
