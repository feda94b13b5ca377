"""General-purpose DataFrame operators that stay distributed across the cluster under key skew."""
