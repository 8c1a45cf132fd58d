"""Batch financial appraisal of home-care programme scenarios."""
