"""Query plan patterns for skew mitigation and fault tolerance on large clusters."""
