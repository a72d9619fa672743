"""Readers for data from the CRM, the spreadsheets and the legacy database."""
