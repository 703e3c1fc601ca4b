"""Readers and writers: source tables, the workbook decoder and the table store."""
