"""Plans that connect transformations to input tables, and the end-to-end pipelines built on them."""
