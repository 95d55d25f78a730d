"""Structured Streaming jobs that keep reports current while scores arrive.

Every job reads the evaluations table as a file stream, drops re-delivered copies by
``evaluation_id`` with a state store (copies may arrive any time later, so the state keeps every
id), and writes through a checkpoint so that a restart neither loses nor repeats rows.
"""
