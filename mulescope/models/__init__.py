"""Account scoring models: an isolation forest and boosted trees."""
