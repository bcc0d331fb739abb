"""Revenue and user analytics that need Silver events rather than Gold's daily aggregates."""
