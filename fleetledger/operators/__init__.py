"""DataFrame operators that keep work distributed across the cluster under key skew."""
