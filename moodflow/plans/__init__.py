"""Batch jobs: one function per report or table, each taking (spark, tables_dir)."""
