"""Operators for preparing text corpora: tokens, neighbours, near copies, secrets, archives and more."""
