"""DataFrame operators: quality, features, analytics, insights, usage."""
