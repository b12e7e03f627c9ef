"""Readers and writers for input tables, stored responses, the CSV feed tree and incrementally updated tables."""
