"""Column expressions shared by the jobs: dates, format rules, display text."""
