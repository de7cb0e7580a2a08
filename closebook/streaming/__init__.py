"""Streaming versions of the warehouse jobs, for data needed before the nightly batch run."""
