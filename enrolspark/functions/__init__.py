"""Column expressions shared by the jobs: cleaning, validation and keys."""
