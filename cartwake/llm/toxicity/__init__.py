"""A toxicity classifier trained not to flag text merely for mentioning an identity group."""
