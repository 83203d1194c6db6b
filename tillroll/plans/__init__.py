"""Retail queries, organised by subject area.

Each module defines DataFrame transformations, followed by the named queries that apply them to the
standard tables in a data directory. A ``.sql`` file of the same name provides each query's
reference implementation in plain DuckDB SQL; the tests compare the two.
"""
