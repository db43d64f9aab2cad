"""The lending star model and the jobs, reports and checks built on it."""
