"""Query plans: the marts, the delivery analysis, quality checks, reports and their jobs."""
