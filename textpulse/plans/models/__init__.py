"""External model analysis: inference, response loading and health monitoring."""
