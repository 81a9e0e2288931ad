"""Readers and writers: shop tables, CSV folders, versioned result tables and JSON reports."""
