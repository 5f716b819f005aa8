"""Column expressions and small conversions. Nothing here reads data or starts a job."""
