"""Readers for landed tables, warehouse tables and paged JSON APIs."""
