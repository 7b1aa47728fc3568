"""Column functions: cleaning, defaults and lenient casts, all native Spark expressions."""
