"""Reconciliation pipelines and the analyses built on them."""
