"""Reading delivered feeds and landing them into raw tables."""
