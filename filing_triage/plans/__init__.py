"""Composed jobs: the prepared worklist, the priority report and their runs."""
