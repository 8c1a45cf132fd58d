"""Weighted indicators from the time-use survey and the carer survey."""
