"""Incremental batch updates of stored tables from new order lines and corrections."""
