"""Extract area and price from listing descriptions using an LLM or a rule."""
