"""Relational building blocks: filters, joins, the key comparison and gap-free numbering."""
