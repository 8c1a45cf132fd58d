"""Access to formal care: facility counts within walking distance of each tract, and coverage gaps."""
