"""Population census processing: typed area records, care load metrics and suppressed values."""
