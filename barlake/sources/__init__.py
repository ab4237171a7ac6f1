"""Readers and writers for input tables, landed text files, the warehouse and the data lake."""
