"""Readers and writers for input tables, spreadsheet workbooks, warehouse tables and intermediate results."""
