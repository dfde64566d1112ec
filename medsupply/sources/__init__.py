"""Delivered tables, feed specifications, the file catalog and stage writers."""
