"""Write results as catalog tables and files, and read them back."""
