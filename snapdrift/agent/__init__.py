"""Select, route and script the servers' scheduled jobs without ever executing them."""
