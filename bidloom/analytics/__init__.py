"""Analytics on the tender store: demand, related tenders, buyers and sketches."""
