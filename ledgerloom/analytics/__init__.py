"""Exact reports over decoded blocks and the stored graph."""
