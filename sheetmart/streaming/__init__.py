"""Continuous variants of the benefit build and of workbook landing."""
