"""DataFrame-in, DataFrame-out operators for report cleaning, upserts and analytics."""
