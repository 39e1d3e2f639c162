"""Training, persistence and scoring of fraud models."""
