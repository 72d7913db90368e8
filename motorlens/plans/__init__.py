"""Composed jobs: ready-to-run queries over a table folder and the batch report."""
