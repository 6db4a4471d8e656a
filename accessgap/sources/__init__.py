"""Readers and writers: raw tables, CSV stage files, crawled API pages."""
