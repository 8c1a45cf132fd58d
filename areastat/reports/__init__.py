"""User-facing reports: within-state municipality comparisons, findings and headline figures.

Findings are rows of values and flags. Rendering them as text is left to the presentation layer.
"""
